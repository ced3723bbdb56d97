"""The daily job: replay, rerun, a stop and restart, audit rows and the ingest ledger."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import facts
from cardsentry.operators.staging import stage_transactions, typed_transactions
from cardsentry.plans import daily, queries
from cardsentry.plans.queries import raw
from cardsentry.session import new_work_dir, stored
from tests.helpers import sorted_rows, spark_rows


@pytest.fixture(scope="module")
def replayed(spark, small_folder):
    t = raw(spark, small_folder)
    wh = daily.Warehouse(spark, new_work_dir(spark, "test-replay"))
    report = spark_rows(daily.replay_all_batches(spark, t, wh))
    return t, wh, report


def test_pairs_reported_once(replayed):
    _, _, report = replayed
    pairs = [(r[1], r[4]) for r in report]
    assert report and len(pairs) == len(set(pairs))


def test_report_dt_is_next_midnight_of_a_complete_date(spark, replayed):
    t, wh, report = replayed
    dates = set(daily.complete_batch_dates(t.feed_files))
    for r in report:
        assert r[5].time() == dt.time(0, 0) and (r[5] - dt.timedelta(days=1)).date() in dates


def test_incomplete_dates_are_never_loaded(spark, replayed):
    t, wh, _ = replayed
    complete = set(daily.complete_batch_dates(t.feed_files))
    loaded = {r["batch_date"] for r in wh.read("dwh_fact_transactions", wh.ledger_dates()).select("batch_date").distinct().collect()}
    assert loaded <= complete
    assert set(wh.ledger_dates()) == complete


def test_rerun_adds_nothing(spark, replayed):
    t, wh, report = replayed
    ledger_before = sorted_rows(spark_rows(wh.read("ingest_ledger", wh.ledger_dates())))
    again = spark_rows(daily.replay_all_batches(spark, t, wh))
    assert sorted_rows(again) == sorted_rows(report)
    assert sorted_rows(spark_rows(wh.read("ingest_ledger", wh.ledger_dates()))) == ledger_before


def test_audit_rows_per_step_in_order(spark, replayed):
    _, wh, _ = replayed
    audit = daily.read_audit(wh).orderBy("batch_date", "step_no").collect()
    by_date = {}
    for r in audit:
        by_date.setdefault(r["batch_date"], []).append(r)
    assert set(by_date) == set(wh.ledger_dates())
    for rows in by_date.values():
        assert [r["process_name"] for r in rows] == list(daily.STEPS)
        assert all(r["status"] == "success" and r["error_message"] is None for r in rows)
        for a, b in zip(rows, rows[1:]):
            assert a["start_time"] <= a["end_time"] <= b["start_time"]


def test_ledger_counts_rows_per_file(spark, replayed):
    t, wh, _ = replayed
    ledger = {r["file_name"]: r["rows"] for r in wh.read("ingest_ledger", wh.ledger_dates()).collect()}
    counts = {
        r["file_name"]: r["n"]
        for r in t.txn_feed.select("file_name")
        .unionByName(t.terminal_snapshots.select("file_name"))
        .unionByName(t.blacklist_feed.select("file_name"))
        .groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert ledger and all(ledger[f] == counts.get(f, 0) for f in ledger)


class _Stop(RuntimeError):
    pass


def test_stop_and_resume_gives_the_same_report(spark, small_folder, replayed):
    _, _, report = replayed
    t = raw(spark, small_folder)
    wh = daily.Warehouse(spark, new_work_dir(spark, "test-resume"))
    stop_date = daily.complete_batch_dates(t.feed_files)[2]

    def stop(d, step):
        if d == stop_date and step == daily.STEPS[4]:
            raise _Stop("stop for the test")

    with pytest.raises(_Stop):
        daily.replay_all_batches(spark, t, wh, on_step=stop)
    assert stop_date not in wh.ledger_dates()
    failed = daily.read_audit(wh).where(F.col("status") == "failed").collect()
    assert [(r["batch_date"], r["process_name"]) for r in failed] == [(stop_date, daily.STEPS[4])]
    assert failed[0]["error_message"]
    resumed = spark_rows(daily.replay_all_batches(spark, t, wh))
    assert sorted_rows(resumed) == sorted_rows(report)
    fact = wh.read("dwh_fact_transactions", wh.ledger_dates())
    assert fact.count() == fact.select("trans_id").distinct().count()


def test_row_counts_match_the_tables(spark, replayed):
    t, wh, report = replayed
    dates = wh.ledger_dates()
    counts = {(r["batch_date"], r["table_name"]): (r["rows_in"], r["rows_out"]) for r in daily.read_row_counts(wh).collect()}
    assert len(counts) == 7 * len(dates) == daily.read_row_counts(wh).count()
    delivered = {(r["batch_date"], r["feed"]): r["n"] for r in wh.read("ingest_ledger", dates).groupBy(
        "batch_date", "feed").agg(F.sum("rows").alias("n")).collect()}
    written = {
        table: {r["batch_date"]: r["n"] for r in wh.read(table, dates).where(kept).groupBy("batch_date").agg(
            F.count(F.lit(1)).alias("n")).collect()}
        for table, kept in (
            ("stg_transactions", "reject_reason is null"), ("stg_terminals", "true"), ("stg_passport_blacklist", "true"),
            ("dwh_fact_transactions", "true"), ("dwh_fact_passport_blacklist", "true"), ("rep_fraud", "true"),
            ("dwh_dim_terminals_hist", "effective_to > timestamp_ntz'2999-01-01 00:00:00' and deleted_flg = 0"),
        )
    }
    feeds = {"stg_transactions": "transactions", "stg_terminals": "terminals", "stg_passport_blacklist": "passport_blacklist"}
    staged = {
        "dwh_fact_transactions": "stg_transactions", "dwh_fact_passport_blacklist": "stg_passport_blacklist",
        "dwh_dim_terminals_hist": "stg_terminals",
    }
    for (date, table), (taken_in, out) in counts.items():
        assert out == written[table].get(date, 0), (date, table)
        if table in feeds:
            assert taken_in == delivered[date, feeds[table]]
        else:
            assert taken_in == (written[staged[table]].get(date, 0) if table in staged else None)


def test_appending_to_a_report_again_adds_nothing(spark, small_folder, tmp_path):
    hits = spark.createDataFrame(
        [(f"t{i}", dt.datetime(2021, 3, 1, i), p, "x", "1", "multi_city") for i, p in enumerate(["a", "a", None, "b"])],
        "trans_id string, event_dt timestamp_ntz, passport string, fio string, phone string, event_type string",
    )
    path = str(tmp_path / "report")
    first = spark_rows(queries.append_to_report(hits.where("passport <> 'b'"), path, dt.datetime(2021, 3, 2)))
    again = spark_rows(queries.append_to_report(hits, path, dt.datetime(2021, 3, 3)))
    assert len(first) == 1 and sorted((str(r[1]), r[5].day) for r in again) == [("None", 3), ("a", 2), ("b", 3)]


def test_a_later_load_keeps_earlier_conflicts(spark, tmp_path):
    """Two batches, each with an id whose copies disagree; the rows are made up."""
    feed = "transaction_id string, transaction_date string, amount string, card_num string, oper_type string, oper_result string, terminal string, file_name string"
    path = str(tmp_path / "fact")
    for day in ("01", "02"):
        rows = [(f"id{day}", f"2021-03-{day} 10:00:00", a, "c", "PAYMENT", "SUCCESS", "T", f"transactions_{day}032021_00001.txt") for a in ("1", "2")]
        queries.append_new_transactions(spark, stage_transactions(spark.createDataFrame(rows, feed)), path)
    kept = spark.read.parquet(f"{path}_conflicts").select("transaction_id").collect()
    assert sorted(r[0] for r in kept) == ["id01", "id02"]


def test_only_special_ids_are_compared(spark):
    """One batch with plain, repeated, conflicting and known ids; the rows are made up."""
    feed = "transaction_id string, transaction_date string, amount string, card_num string, oper_type string, oper_result string, terminal string, file_name string"
    delivered = [("plain", "1"), ("twice", "1"), ("twice", "1"), ("differs", "1"), ("differs", "2"), ("known", "1"), ("bad", "x"), ("bad", "3")]
    rows = [(i, "2021-03-02 10:00:00", a, "c", "PAYMENT", "SUCCESS", "T", "transactions_02032021_00001.txt") for i, a in delivered]
    typed = stored(typed_transactions(spark.createDataFrame(rows, feed)), "typed")
    special = stored(facts.special_ids(typed, spark.createDataFrame([("known",), ("other",)], "trans_id string")), "special")
    assert sorted(map(tuple, special.collect())) == [("differs", True, False), ("known", False, True), ("twice", True, False)]
    new = facts.load_new_transactions(typed, special)
    assert sorted((r["trans_id"], int(r["amt"])) for r in new.collect()) == [("bad", 3), ("plain", 1), ("twice", 1)]
    rejects = facts.transaction_rejects(typed, special.where("repeated"))
    assert sorted_rows(spark_rows(rejects)) == sorted_rows(spark_rows(facts.transaction_rejects(typed)))
    assert sorted(r["transaction_id"] for r in rejects.collect()) == ["bad", "differs", "differs"]


def test_rejects_by_file_compares_only_repeated_ids(spark):
    """Copies in one file, over two dates, in conflict and in a file without a date; the rows are made up."""
    feed = "transaction_id string, transaction_date string, amount string, card_num string, oper_type string, oper_result string, terminal string, file_name string"
    first, second, undated = "transactions_02032021_00001.txt", "transactions_03032021_00001.txt", "transactions.txt"
    delivered = [
        ("plain", "1", first), ("twice", "1", first), ("twice", "1", first), ("differs", "1", first), ("differs", "2", first),
        ("bad", "x", first), ("twice", "1", second), ("later", "1", second), (None, "1", second), ("lost", "1", undated),
    ]
    rows = [(i, "2021-03-02 10:00:00", a, "c", "PAYMENT", "SUCCESS", "T", name) for i, a, name in delivered]
    typed = stored(typed_transactions(spark.createDataFrame(rows, feed)), "typed")
    repeated = stored(facts.repeated_ids(typed), "repeated")
    assert sorted(r[0] for r in repeated.collect()) == ["differs", "twice"]
    found = facts.rejects_by_file(typed, repeated).drop("batch_date")
    # rows, loaded, missing_id, bad_date, bad_amount, conflict
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        first: (6, 2, 0, 0, 1, 2), second: (3, 1, 1, 0, 0, 0), undated: (1, 0, 0, 0, 0, 0),
    }
