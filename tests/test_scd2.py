"""Terminal history: the date-by-date fold, its one-pass form and the history invariants."""

from __future__ import annotations

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardsentry.operators import inspection, scd2
from cardsentry.operators.staging import stage_terminal_snapshots
from cardsentry.plans import queries
from cardsentry.plans.history import build_terminal_history
from cardsentry.schemas import HISTORY_COLUMNS
from tests.helpers import sorted_rows, spark_rows

D = dt.date
STAGED = "batch_date date, terminal_id string, terminal_type string, terminal_city string, terminal_address string"


def _dates(spark, dates):
    return spark.createDataFrame([(d,) for d in dates], "batch_date date")


def test_fold_equals_one_pass_on_tables(spark, small_folder):
    folded = queries.terminal_history(spark, small_folder)
    one_pass = queries._history(queries.raw(spark, small_folder))
    assert sorted_rows(spark_rows(folded)) == sorted_rows(spark_rows(one_pass.select(*HISTORY_COLUMNS)))


def test_history_has_no_integrity_violations(spark, small_folder):
    assert queries.history_integrity_violations(spark, small_folder).count() == 0


def test_empty_snapshot_flags_every_open_version(spark):
    snap1 = spark.createDataFrame([(D(2021, 3, 1), "T1", "POS", "A", "x"), (D(2021, 3, 1), "T2", "ATM", "B", "y")], STAGED)
    h1 = scd2.apply_snapshot(scd2.empty_history(spark), snap1, D(2021, 3, 1))
    empty = spark.createDataFrame([], STAGED)
    h2 = scd2.apply_snapshot(h1, empty, D(2021, 3, 2)).collect()
    assert {(r["terminal_id"], r["deleted_flg"], r["effective_to"]) for r in h2} == {
        ("T1", 1, dt.datetime(2021, 3, 1, 23, 59, 59)),
        ("T2", 1, dt.datetime(2021, 3, 1, 23, 59, 59)),
    }


def test_null_change_counts_and_equal_null_does_not(spark):
    snap1 = spark.createDataFrame([(D(2021, 3, 1), "T1", None, "A", "x"), (D(2021, 3, 1), "T2", "POS", None, "y")], STAGED)
    snap2 = spark.createDataFrame([(D(2021, 3, 2), "T1", "POS", "A", "x"), (D(2021, 3, 2), "T2", "POS", None, "y")], STAGED)
    h1 = scd2.apply_snapshot(scd2.empty_history(spark), snap1, D(2021, 3, 1))
    h2 = scd2.apply_snapshot(h1, snap2, D(2021, 3, 2))
    counts = {r["terminal_id"]: r["n"] for r in h2.groupBy("terminal_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"T1": 2, "T2": 1}


def test_rerun_of_unchanged_snapshot_changes_nothing(spark):
    snap = spark.createDataFrame([(D(2021, 3, 1), "T1", "POS", "A", "x")], STAGED)
    h1 = scd2.apply_snapshot(scd2.empty_history(spark), snap, D(2021, 3, 1))
    h2 = scd2.apply_snapshot(h1, snap, D(2021, 3, 2))
    assert sorted_rows(spark_rows(h1)) == sorted_rows(spark_rows(h2))


listings = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=5),
        st.sampled_from(["T1", "T2", "T3"]),
        st.sampled_from(["POS", "ATM", None]),
        st.sampled_from(["Alpha", "Alpha ", "Beta", None]),
    ),
    max_size=15,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(listings)
def test_fold_equals_one_pass_random(spark, rows):
    days = [D(2021, 3, d) for d in range(1, 6)]
    staged = spark.createDataFrame([(D(2021, 3, d), t, ty, c, "addr") for d, t, ty, c in rows], STAGED)
    folded = build_terminal_history(spark, staged, days, tempfile.mkdtemp(prefix="hist-"))
    one_pass = scd2.history_from_snapshots(staged, _dates(spark, days)).select(*HISTORY_COLUMNS)
    assert sorted_rows(spark_rows(folded)) == sorted_rows(spark_rows(one_pass))
    last = staged.where(F.col("batch_date") == F.lit("2021-03-05").cast("date"))
    assert inspection.history_integrity_violations(folded, last).count() == 0


def test_churn_counts_match_the_steps(spark, small_folder):
    t = queries.raw(spark, small_folder)
    dates = queries._complete_dates_list(t)
    staged = stage_terminal_snapshots(t.terminal_snapshots)
    history = scd2.empty_history(spark)
    expected = {}
    for d in dates:
        snap = staged.where(F.col("batch_date") == F.lit(d.isoformat()).cast("date"))
        changes = scd2.snapshot_changes(history, snap)
        counts = {r["action"]: r["n"] for r in changes.groupBy("action").agg(F.count(F.lit(1)).alias("n")).collect()}
        # The test history is a few rows; rebuilding it from its rows keeps the plan short.
        history = spark.createDataFrame(scd2.apply_snapshot(history, snap, d).collect(), history.schema)
        open_after = history.where(scd2.is_open()).count()
        expected[d] = (counts.get("new", 0), counts.get("changed", 0), counts.get("deleted", 0), open_after)
    got = {
        r["batch_date"]: (r["new_terminals"], r["changed_terminals"], r["deleted_terminals"], r["open_after"])
        for r in queries.terminal_churn_daily(spark, small_folder).collect()
    }
    assert got == expected
