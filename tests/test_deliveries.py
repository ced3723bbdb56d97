"""The daily job on delivered files, and on a date whose delivery was completed late."""

from __future__ import annotations

import csv
import dataclasses
import io

import pytest
from pyspark.sql import functions as F

from cardsentry.functions.columns import batch_date_of
from cardsentry.plans import daily
from cardsentry.plans.deliveries import load_delivered_files
from cardsentry.plans.queries import raw, scan_delimited, scan_xlsx
from cardsentry.session import new_work_dir
from cardsentry.sources.delimited import TRANSACTION_COLUMNS
from cardsentry.sources.tables import read_table
from cardsentry.streaming.delivery_folder import FILES, follow_delivery_folder
from tests.helpers import sorted_rows, spark_rows


def _state(wh):
    """What the warehouse holds of its loaded dates, but for the times of the runs."""
    tables = ("rep_fraud", "dwh_fact_transactions", "dwh_dim_terminals_hist", "ingest_ledger")
    return {t: sorted_rows(spark_rows(wh.read(t, wh.ledger_dates()).drop("ingested_at"))) for t in tables}


@pytest.fixture(scope="module")
def from_tables(spark, small_folder):
    """The first days' tables, with the sizes of the delivered files, and their warehouse."""
    files = read_table(spark, small_folder, "delivered_files")
    sizes = files.select("file_name", F.octet_length("content").alias("size_bytes"))
    t = dataclasses.replace(raw(spark, small_folder), feed_files=sizes)
    wh = daily.Warehouse(spark, new_work_dir(spark, "test-tables"))
    daily.replay_all_batches(spark, t, wh)
    return t, _state(wh)


def test_files_give_what_their_tables_give(spark, small_folder, from_tables):
    t, want = from_tables
    wh = daily.Warehouse(spark, new_work_dir(spark, "test-files"))
    files = read_table(spark, small_folder, "delivered_files")
    load_delivered_files(files, t.cards, t.accounts, t.card_holders, wh)
    assert want["rep_fraud"] and _state(wh) == want
    assert 0 in {r["rows"] for r in wh.read("ingest_ledger", wh.ledger_dates()).collect()}


@pytest.mark.parametrize("folder", ["small_folder", "odd_folder"])
def test_transaction_files_by_the_csv_module(spark, folder, request):
    folder = request.getfixturevalue(folder)
    want = []
    for r in read_table(spark, folder, "delivered_files").where("file_name rlike '^transactions.*txt$'").collect():
        lines = csv.DictReader(io.StringIO(bytes(r["content"]).decode("utf-8-sig"), newline=""), delimiter=";")
        want += [(*(row[c] or None for c in TRANSACTION_COLUMNS), r["file_name"]) for row in lines]
    assert want and sorted_rows(spark_rows(scan_delimited(spark, folder))) == sorted_rows(want)


def test_terminal_workbooks_hold_the_snapshots(spark, small_folder):
    got = scan_xlsx(spark, small_folder)
    files = read_table(spark, small_folder, "delivered_files").select("file_name")
    want = read_table(spark, small_folder, "terminal_snapshots").join(files, "file_name", "left_semi")
    want = want.select(*[F.nullif(F.col(c), F.lit("")) for c in got.columns])
    assert sorted_rows(spark_rows(got)) == sorted_rows(spark_rows(want))


def test_late_date_ends_as_if_it_had_come_in_time(spark, from_tables):
    t, want = from_tables
    wh = daily.Warehouse(spark, new_work_dir(spark, "test-late"))
    late = daily.complete_batch_dates(t.feed_files)[1]
    is_late = (batch_date_of() == F.lit(late)) & F.col("file_name").startswith("passport_blacklist")
    before = dataclasses.replace(t, feed_files=t.feed_files.where(~F.coalesce(is_late, F.lit(False))))
    daily.replay_all_batches(spark, before, wh)
    assert late not in wh.ledger_dates() and max(wh.ledger_dates()) > late
    with pytest.raises(ValueError, match="replay"):
        daily.daily_batch_run(spark, t, wh, late)
    daily.replay_all_batches(spark, t, wh)
    assert _state(wh) == want


def test_files_may_arrive_in_any_order(spark, small_folder, from_tables, tmp_path):
    """A later date first, then the rest but one workbook and one text file, then these two."""
    t, want = from_tables
    files = read_table(spark, small_folder, "delivered_files").select("file_name", "content").cache()
    dates = daily.complete_batch_dates(t.feed_files)
    last = F.coalesce(batch_date_of() == F.lit(dates[-1]), F.lit(False))
    first = sorted(r[0] for r in files.where(batch_date_of() == F.lit(dates[0])).select("file_name").collect())
    held = F.col("file_name").isin(
        [n for n in first if n.startswith("passport")][:1] + [n for n in first if n.startswith("transactions")][-1:]
    )
    for arrival in (last, ~last & ~held, held):
        files.where(arrival).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    wh = daily.Warehouse(spark, new_work_dir(spark, "test-stream"))
    for _ in range(2):  # going on when nothing new has come changes nothing
        stream = spark.readStream.schema(FILES).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
        follow_delivery_folder(stream, t.cards, t.accounts, t.card_holders, wh, str(tmp_path / "job"))
        assert _state(wh) == want
