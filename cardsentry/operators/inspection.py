"""Inspection queries over the terminal history and the raw snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.columns import batch_date_of
from cardsentry.operators.scd2 import is_open
from cardsentry.schemas import HISTORY_COLUMNS, TERMINAL_ATTRS


def deleted_terminals(history: DataFrame) -> DataFrame:
    """Versions flagged as deleted."""
    return history.where(F.col("deleted_flg") == 1).select(*HISTORY_COLUMNS)


def changed_terminals(history: DataFrame) -> DataFrame:
    """The full history of terminals with two or more versions, by terminal then start."""
    multi = history.groupBy("terminal_id").agg(F.count(F.lit(1)).alias("n")).where("n >= 2")
    return (
        history.join(multi.select("terminal_id"), "terminal_id", "left_semi")
        .select(*HISTORY_COLUMNS)
        .orderBy("terminal_id", "effective_from")
    )


def history_version_counts(history: DataFrame) -> DataFrame:
    """Terminals with more than one version: versions, deleted versions, whether one is open."""
    return (
        history.groupBy("terminal_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(F.col("deleted_flg") == 1).alias("deleted_versions"),
            F.max(is_open()).alias("is_open"),
        )
        .where(F.col("versions") > 1)
    )


def history_integrity_violations(history: DataFrame, last_snapshot: DataFrame) -> DataFrame:
    """Broken history invariants, one row per (check, terminal); a correct history gives none.

    Overlaps are found with a running maximum of earlier end times per
    terminal, so versions are never compared pairwise.
    """
    open_rows = history.where(is_open())
    multiple_open = (
        open_rows.groupBy("terminal_id").agg(F.count(F.lit(1)).alias("n")).where("n >= 2")
        .select(F.lit("multiple_open").alias("check_name"), "terminal_id")
    )
    w = Window.partitionBy("terminal_id").orderBy("effective_from", "effective_to").rowsBetween(
        Window.unboundedPreceding, -1
    )
    overlap = (
        history.withColumn("prev_end", F.max("effective_to").over(w))
        .where(F.col("effective_from") <= F.col("prev_end"))
        .select(F.lit("overlap").alias("check_name"), "terminal_id")
    )
    inverted = history.where(F.col("effective_to") < F.col("effective_from")).select(
        F.lit("inverted").alias("check_name"), "terminal_id"
    )
    snap = last_snapshot.where(F.col("terminal_id").isNotNull()).select(
        F.col("terminal_id").alias("s_id"), *[F.col(a).alias(f"s_{a}") for a in TERMINAL_ATTRS]
    )
    match = (open_rows["terminal_id"] == snap["s_id"])
    for a in TERMINAL_ATTRS:
        match = match & open_rows[a].eqNullSafe(snap[f"s_{a}"])
    stale_open = open_rows.join(snap, match, "left_anti").select(
        F.lit("stale_open").alias("check_name"), "terminal_id"
    )
    missing_open = (
        snap.select(F.col("s_id").alias("terminal_id"))
        .join(open_rows.select("terminal_id"), "terminal_id", "left_anti")
        .select(F.lit("missing_open").alias("check_name"), "terminal_id")
    )
    return reduce(
        DataFrame.unionByName, [multiple_open, overlap, inverted, stale_open, missing_open]
    ).distinct()


def terminal_city_set(terminal_snapshots: DataFrame) -> DataFrame:
    """Every terminal's distinct listed cities, sorted by code point, and their number."""
    return (
        terminal_snapshots.where(F.col("terminal_id").isNotNull())
        .groupBy("terminal_id")
        .agg(F.array_sort(F.collect_set("terminal_city")).alias("cities"))
        .withColumn("city_count", F.size("cities").cast("int"))
    )


def snapshot_duplicates(terminal_snapshots: DataFrame) -> DataFrame:
    """Terminals listed more than once in one day's snapshot, and whether the listings agree."""
    return (
        terminal_snapshots.where(F.col("terminal_id").isNotNull())
        .groupBy(batch_date_of("file_name").alias("batch_date"), "terminal_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct(F.struct(*[F.col(a) for a in TERMINAL_ATTRS])).alias("versions"),
        )
        .where(F.col("listings") >= 2)
        .withColumn("kind", F.when(F.col("versions") == 1, "exact").otherwise("conflict"))
    )


def terminal_churn_daily(history: DataFrame, dates: DataFrame) -> DataFrame:
    """Per applied date: terminals opened, changed and removed, and open versions after it.

    Derived from the final history alone: a change at date ``d`` closes a
    version at ``d - 1 s`` with flag 0 and opens one at ``d``; a removal closes
    with flag 1; other versions starting at ``d`` are new or returning.  Open
    versions after ``d`` are all starts up to ``d`` minus all closures up to
    ``d``, a running sum over the per-date counts (one row per date).
    """
    starts = history.groupBy(F.to_date("effective_from").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("starts")
    )
    ends = (
        history.where(~is_open())
        .groupBy(F.to_date(F.col("effective_to") + F.expr("INTERVAL 1 SECOND")).alias("batch_date"))
        .agg(
            F.count_if(F.col("deleted_flg") == 0).alias("changed"),
            F.count_if(F.col("deleted_flg") == 1).alias("deleted"),
        )
    )
    base = dates.select("batch_date").distinct()
    counted = base.join(starts, "batch_date", "left").join(ends, "batch_date", "left").select(
        "batch_date",
        F.coalesce("starts", F.lit(0)).alias("starts"),
        F.coalesce("changed", F.lit(0)).alias("changed"),
        F.coalesce("deleted", F.lit(0)).alias("deleted"),
    )
    running = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    return counted.select(
        "batch_date",
        (F.col("starts") - F.col("changed")).cast("bigint").alias("new_terminals"),
        F.col("changed").cast("bigint").alias("changed_terminals"),
        F.col("deleted").cast("bigint").alias("deleted_terminals"),
        F.sum(F.col("starts") - F.col("changed") - F.col("deleted"))
        .over(running)
        .cast("bigint")
        .alias("open_after"),
    )
