"""Feed files round-trip: text files and workbooks read back to the same rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from cardsentry.operators.batches import batch_completeness
from cardsentry.sources.delimited import read_delimited
from cardsentry.sources.listing import list_folder
from cardsentry.sources.tables import read_table
from cardsentry.sources.xlsx import read_blacklist_workbooks, read_terminal_workbooks
from tests.helpers import sorted_rows, spark_rows
from tests.workbooks import write_workbook

TXN_COLS = ["transaction_id", "transaction_date", "amount", "card_num", "oper_type", "oper_result", "terminal"]


def _write_text(path, header, rows):
    with open(path, "w", encoding="utf-8") as f:
        f.write(";".join(header) + "\n")
        for r in rows:
            f.write(";".join("" if v is None else v for v in r) + "\n")


def test_transaction_files_round_trip(spark, small_folder):
    feed = read_table(spark, small_folder, "txn_feed")
    folder = tempfile.mkdtemp(prefix="txt-")
    rows = feed.collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append([r[c] for c in TXN_COLS])
    for i, (name, rs) in enumerate(sorted(by_file.items())):
        cols = TXN_COLS if i % 2 == 0 else list(reversed(TXN_COLS))
        ordered = [[dict(zip(TXN_COLS, r))[c] for c in cols] for r in rs]
        _write_text(os.path.join(folder, name), cols, ordered)
    back = read_delimited(spark, folder)

    def empty_as_null(df):
        return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in TXN_COLS], "file_name")

    assert sorted_rows(spark_rows(back)) == sorted_rows(spark_rows(empty_as_null(feed)))


def _read(spark, tmp_path, text, columns=("a", "b")):
    (tmp_path / "made_up.txt").write_bytes(text.encode())
    return sorted_rows([tuple(r)[:-1] for r in read_delimited(spark, str(tmp_path), columns).collect()])


def test_quotes_line_ends_and_byte_order_mark(spark, tmp_path):
    text = '\ufeffb;note;a\r\n"x ""y"" z";"1;2";1\r\n"two\nlines";;""\r\n;;3'
    assert _read(spark, tmp_path, text) == sorted_rows([("1", 'x "y" z'), ("", "two\nlines"), ("3", None)])


def test_column_beyond_a_hundred_others(spark, tmp_path):
    names = [f"c{i}" for i in range(100)]
    text = ";".join([*names, "a"]) + "\n" + ";".join([*names, "last"])
    assert _read(spark, tmp_path, text) == [("last", None)]


def test_repeated_header_lines_are_no_rows(spark, tmp_path):
    assert _read(spark, tmp_path, "a;b\n1;2\na;b\n3;4\n") == [("1", "2"), ("3", "4")]


def test_header_alone_has_no_rows(spark, tmp_path):
    assert _read(spark, tmp_path, "a;b\n") == []


@pytest.mark.parametrize("text", ["1;2\n3;4\n", "a;b\n1;2;3\n"])
def test_file_that_does_not_fit_its_header_is_named(spark, tmp_path, text):
    with pytest.raises(PythonException, match="made_up.txt"):
        _read(spark, tmp_path, text)


def test_terminal_workbooks_round_trip(spark, small_folder):
    snaps = read_table(spark, small_folder, "terminal_snapshots")
    folder = tempfile.mkdtemp(prefix="xlsx-")
    cols = ["terminal_id", "terminal_type", "terminal_city", "terminal_address"]
    by_file = {}
    for r in snaps.collect():
        by_file.setdefault(r["file_name"], []).append([r[c] for c in cols])
    for name, rs in by_file.items():
        write_workbook(os.path.join(folder, name), cols, rs)
    back = read_terminal_workbooks(spark, folder)
    assert sorted_rows(spark_rows(back)) == sorted_rows(spark_rows(snaps))


def test_blacklist_workbook_dates(spark):
    folder = tempfile.mkdtemp(prefix="xlsx-")
    # Made-up passports; 44256 is the serial day number of 2021-03-01.
    write_workbook(
        os.path.join(folder, "passport_blacklist_01032021_00000.xlsx"),
        ["date", "passport"],
        [[44256, "0000 000001"], ["2021-02-27", "0000 000002"], [44256, None]],
    )
    rows = sorted(
        (r["passport"] or "", r["entry_date"]) for r in read_blacklist_workbooks(spark, folder).collect()
    )
    assert rows == [("", dt.date(2021, 3, 1)), ("0000 000001", dt.date(2021, 3, 1)), ("0000 000002", dt.date(2021, 2, 27))]


def test_empty_uploads_are_listed_but_complete_no_date(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    for name, size in (
        ("transactions_01032021_00000.txt", 5),
        ("terminals_01032021_00000.xlsx", 5),
        ("passport_blacklist_01032021_00000.xlsx", 5),
        ("transactions_02032021_00000.txt", 0),
        ("terminals_02032021_00000.xlsx", 5),
        ("passport_blacklist_02032021_00000.xlsx", 5),
    ):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"x" * size)
    listing = list_folder(spark, folder)
    assert listing.count() == 6
    got = {r["batch_date"]: r["complete"] for r in batch_completeness(listing).collect()}
    assert got == {dt.date(2021, 3, 1): True, dt.date(2021, 3, 2): False}
