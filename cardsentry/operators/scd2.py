"""Type-2 history of payment terminals.

A version is *open* while it ends at 2999-12-31 23:59:59 with
``deleted_flg = 0``.  Applying one full snapshot at ``as_of``:

* a present terminal without an open version opens ``[as_of, open end]``;
* an open version with equal attributes (NULL equal to NULL) stays;
* an open version with other attributes ends at ``as_of - 1 s`` and a new
  version opens with the snapshot's attributes;
* an open version whose terminal is absent ends at ``as_of - 1 s`` with
  ``deleted_flg = 1``.

Closed versions never change.  Applying a snapshot is one full outer join
of the open versions with the snapshot, each side shuffled once on
``terminal_id``; every key yields up to two rows through ``explode``, so no
UPDATE is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.functions.columns import minus_one_second, null_safe_differs, ts_literal
from cardsentry.schemas import HISTORY_COLUMNS, OPEN_END_SQL, TERMINAL_ATTRS, TERMINAL_HISTORY

ACTION_SAME = "same"
ACTION_NEW = "new"
ACTION_CHANGED = "changed"
ACTION_DELETED = "deleted"


def open_end() -> Column:
    return F.expr(OPEN_END_SQL)


def is_open(prefix: str = "") -> Column:
    return (F.col(f"{prefix}effective_to") == open_end()) & (F.col(f"{prefix}deleted_flg") == 0)


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], TERMINAL_HISTORY)


def one_listing_per_terminal(snapshot: DataFrame) -> DataFrame:
    """Reduce a snapshot to one attribute set per terminal.

    When a date lists a terminal twice with different attributes any one of
    them may be applied; the smallest, NULLs first, is taken so runs repeat.
    """
    attrs = F.struct(*[F.col(a) for a in TERMINAL_ATTRS])
    return (
        snapshot.where(F.col("terminal_id").isNotNull())
        .groupBy("terminal_id")
        .agg(F.min(attrs).alias("s"))
        .select("terminal_id", *[F.col(f"s.{a}").alias(a) for a in TERMINAL_ATTRS])
    )


def snapshot_changes(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Open versions matched with the snapshot, with the action each terminal needs.

    Columns: ``terminal_id``, the open version as ``o_*``, the snapshot's
    attributes as ``s_*`` and ``action`` (same, new, changed, deleted).
    """
    o = history.where(is_open()).select(
        "terminal_id", *[F.col(c).alias(f"o_{c}") for c in HISTORY_COLUMNS if c != "terminal_id"]
    )
    s = one_listing_per_terminal(snapshot).select(
        "terminal_id", F.lit(True).alias("in_snapshot"),
        *[F.col(a).alias(f"s_{a}") for a in TERMINAL_ATTRS],
    )
    j = o.join(s, "terminal_id", "full_outer")
    differs = null_safe_differs(
        [F.col(f"o_{a}") for a in TERMINAL_ATTRS], [F.col(f"s_{a}") for a in TERMINAL_ATTRS]
    )
    action = (
        F.when(F.col("o_effective_from").isNull(), F.lit(ACTION_NEW))
        .when(F.col("in_snapshot").isNull(), F.lit(ACTION_DELETED))
        .when(differs, F.lit(ACTION_CHANGED))
        .otherwise(F.lit(ACTION_SAME))
    )
    return j.withColumn("action", action)


def _version(terminal_id, attrs: list[Column], start: Column, end: Column, flag: Column) -> Column:
    return F.struct(
        terminal_id.alias("terminal_id"),
        *[c.alias(a) for c, a in zip(attrs, TERMINAL_ATTRS)],
        start.alias("effective_from"),
        end.alias("effective_to"),
        flag.cast("smallint").alias("deleted_flg"),
    )


def _old_version(end: Column, flag: Column) -> Column:
    return _version(
        F.col("terminal_id"), [F.col(f"o_{a}") for a in TERMINAL_ATTRS],
        F.col("o_effective_from"), end, flag,
    )


def _new_version(as_of: Column) -> Column:
    return _version(
        F.col("terminal_id"), [F.col(f"s_{a}") for a in TERMINAL_ATTRS], as_of, open_end(), F.lit(0)
    )


def _rows(changes: DataFrame, versions: Column) -> DataFrame:
    return changes.select(F.explode(versions).alias("v")).select(
        *[F.col(f"v.{c}").alias(c) for c in HISTORY_COLUMNS]
    )


def new_terminal_versions(changes: DataFrame, as_of: dt.date | dt.datetime) -> DataFrame:
    """First or renewed versions for present terminals that had no open version."""
    a = ts_literal(as_of)
    return _rows(changes.where(F.col("action") == ACTION_NEW), F.array(_new_version(a)))


def closed_changed_versions(changes: DataFrame, as_of: dt.date | dt.datetime) -> DataFrame:
    """Open versions whose attributes changed, ended one second before ``as_of``."""
    end = minus_one_second(ts_literal(as_of))
    return _rows(
        changes.where(F.col("action") == ACTION_CHANGED), F.array(_old_version(end, F.lit(0)))
    )


def changed_new_versions(changes: DataFrame, as_of: dt.date | dt.datetime) -> DataFrame:
    """New versions, with the snapshot's attributes, for terminals whose open version changed."""
    a = ts_literal(as_of)
    return _rows(changes.where(F.col("action") == ACTION_CHANGED), F.array(_new_version(a)))


def soft_deleted_versions(changes: DataFrame, as_of: dt.date | dt.datetime) -> DataFrame:
    """Open versions of terminals missing from the snapshot, ended and flagged deleted."""
    end = minus_one_second(ts_literal(as_of))
    return _rows(
        changes.where(F.col("action") == ACTION_DELETED), F.array(_old_version(end, F.lit(1)))
    )


def apply_snapshot(
    history: DataFrame, snapshot: DataFrame, as_of: dt.date | dt.datetime
) -> DataFrame:
    """The whole history after applying one full snapshot at ``as_of``."""
    a = ts_literal(as_of)
    end = minus_one_second(a)
    changes = snapshot_changes(history, snapshot)
    act = F.col("action")
    versions = (
        F.when(act == ACTION_SAME, F.array(_old_version(F.col("o_effective_to"), F.col("o_deleted_flg"))))
        .when(act == ACTION_NEW, F.array(_new_version(a)))
        .when(act == ACTION_CHANGED, F.array(_old_version(end, F.lit(0)), _new_version(a)))
        .otherwise(F.array(_old_version(end, F.lit(1))))
    )
    closed = history.where(~is_open()).select(*HISTORY_COLUMNS)
    return closed.unionByName(_rows(changes, versions))


def history_from_snapshots(staged_snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """The history after applying every listed date in order, computed in one pass.

    Equivalent to folding :func:`apply_snapshot` over ``dates``: per terminal,
    consecutive applied dates with the same attributes form one version; a
    version ends one second before the first later date on which the
    terminal is absent (deleted) or listed differently (changed), and stays
    open when no such date comes.  ``dates`` holds one ``batch_date`` per
    applied date; it is numbered in one small task.
    """
    idx = dates.select("batch_date").distinct().select(
        "batch_date", F.row_number().over(Window.orderBy("batch_date")).alias("i")
    )
    snap = (
        staged_snapshots.where(F.col("terminal_id").isNotNull())
        .groupBy("batch_date", "terminal_id")
        .agg(F.min(F.struct(*[F.col(a) for a in TERMINAL_ATTRS])).alias("s"))
        .join(F.broadcast(idx), "batch_date")
    )
    w = Window.partitionBy("terminal_id").orderBy("i")
    prev_i = F.lag("i").over(w)
    prev_s = F.lag("s").over(w)
    starts = (
        prev_i.isNull()
        | (prev_i != F.col("i") - 1)
        | null_safe_differs([prev_s[a] for a in TERMINAL_ATTRS], [F.col("s")[a] for a in TERMINAL_ATTRS])
    )
    marked = snap.withColumn("start", starts.cast("int")).withColumn("next_i", F.lead("i").over(w))
    islands = marked.withColumn(
        "island", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    versions = islands.groupBy("terminal_id", "island").agg(
        F.min("batch_date").alias("first_date"),
        F.max(F.struct("i", "next_i")).alias("last"),
        F.first("s").alias("s"),
    )
    end_idx = idx.select(F.col("i").alias("end_i"), F.col("batch_date").alias("end_date"))
    v = versions.withColumn("end_i", F.col("last.i") + 1).join(
        F.broadcast(end_idx), "end_i", "left"
    )
    open_ = F.col("end_date").isNull()
    deleted = ~open_ & ~F.col("last.next_i").eqNullSafe(F.col("end_i"))
    return v.select(
        "terminal_id",
        *[F.col(f"s.{a}").alias(a) for a in TERMINAL_ATTRS],
        F.col("first_date").cast("timestamp_ntz").alias("effective_from"),
        F.when(open_, open_end())
        .otherwise(minus_one_second(F.col("end_date").cast("timestamp_ntz")))
        .alias("effective_to"),
        F.when(deleted, 1).otherwise(0).cast("smallint").alias("deleted_flg"),
    )


def point_in_time(history: DataFrame, ts: dt.datetime = dt.datetime(2021, 3, 5, 12, 0, 0)) -> DataFrame:
    """Each terminal's version covering ``ts``, both ends included."""
    t = ts_literal(ts)
    return history.where((F.col("effective_from") <= t) & (t <= F.col("effective_to"))).select(
        "terminal_id", *TERMINAL_ATTRS, "effective_from",
        (F.col("deleted_flg") == 1).alias("later_deleted"),
    )


def transactions_terminal_as_of(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Every loaded transaction with the version of its terminal valid at its time, if any."""
    h = history.select(
        F.col("terminal_id").alias("h_terminal_id"),
        *[F.col(a).alias(f"h_{a}") for a in TERMINAL_ATTRS],
        F.col("effective_from").alias("h_effective_from"),
        F.col("effective_to").alias("h_effective_to"),
    )
    tx = fact.select("trans_id", "trans_date", "terminal")
    cond = (
        (tx["terminal"] == h["h_terminal_id"])
        & (h["h_effective_from"] <= tx["trans_date"])
        & (tx["trans_date"] <= h["h_effective_to"])
    )
    return tx.join(h, cond, "left").select(
        "trans_id", "trans_date", "terminal",
        *[F.col(f"h_{a}").alias(a) for a in TERMINAL_ATTRS],
        F.col("h_effective_from").alias("effective_from"),
        F.col("h_terminal_id").isNotNull().alias("matched"),
    )
