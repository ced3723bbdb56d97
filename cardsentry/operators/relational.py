"""Small relational helpers shared by the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.session import new_work_dir

#: Words of 64 marks in :func:`possible_matches`.  More let fewer strangers pass, and take longer to send.
MARK_WORDS = 1 << 20


def _marked(rows: DataFrame, key: list[str | Column], wanted: DataFrame, how: str) -> DataFrame:
    """Rows with ``__marked``, which is true if their key may be among ``wanted``."""
    place = F.pmod(F.xxhash64(*wanted.columns), F.lit(MARK_WORDS * 64))
    marks = wanted.select(place.alias("__place")).groupBy(F.expr("__place div 64").alias("__word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(__place % 64))")).alias("__marks")
    )
    placed = rows.withColumn("__place", F.pmod(F.xxhash64(*key), F.lit(MARK_WORDS * 64)))
    marked = F.expr("shiftright(__marks, int(__place % 64)) & 1L") == 1
    return placed.join(F.broadcast(marks), F.expr("__place div 64") == F.col("__word"), how).withColumn("__marked", marked)


def possible_matches(rows: DataFrame, key: list[str | Column], wanted: DataFrame) -> DataFrame:
    """Rows whose key may be among ``wanted``: all that are, and a few others.

    Each wanted key (all columns of ``wanted``, of the same types) sets one mark in a table that
    is sent to all tasks and has a fixed size at most.  So most rows without a partner drop out where they
    lie, before an exact join moves the rest.  NULL keys are treated like values.
    """
    return _marked(rows, key, wanted, "inner").where("__marked").select(*rows.columns)


def possible_matches_of_any(rows: DataFrame, wanted: list[tuple[list[str | Column], DataFrame]]) -> DataFrame:
    """Rows that :func:`possible_matches` finds for at least one of several keys, each once, in one pass."""
    found, flags = rows, []
    for n, (key, keys) in enumerate(wanted):
        flags.append(f"__marked_{n}")
        found = _marked(found, key, keys, "left").withColumnRenamed("__marked", flags[-1]).drop("__place", "__word", "__marks")
    return found.where(reduce(lambda a, b: a | b, [F.col(f) for f in flags])).select(*rows.columns)


def without_possible_matches(rows: DataFrame, key: list[str | Column], wanted: DataFrame) -> DataFrame:
    """The rows that :func:`possible_matches` leaves out; none of their keys is among ``wanted``."""
    return _marked(rows, key, wanted, "left").where("__marked IS NOT TRUE").select(*rows.columns)


def with_scalar(df: DataFrame, scalar: DataFrame, name: str) -> DataFrame:
    """Attach the single value of a global aggregate to every row.

    ``scalar`` must be an aggregation without grouping, which always holds
    exactly one row, so broadcasting it is safe at any data size.
    """
    one = scalar.select(F.lit(1).alias("__one"), F.col(scalar.columns[0]).alias(name))
    return df.withColumn("__one", F.lit(1)).join(F.broadcast(one), "__one").drop("__one")


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... in a total order without a single-partition window.

    Rows are range-partitioned on the order, numbered inside each range,
    and shifted by the row counts of all earlier ranges.  Only the per-range
    counts, one row per partition, travel to a single task.  The ranges are
    stored, as dealing the rows out a second time may draw other bounds.
    """
    pid = "__pid"
    folder = new_work_dir(df.sparkSession, "ranges")
    df.repartitionByRange(*order).withColumn(pid, F.spark_partition_id()).write.parquet(folder)
    ranged = df.sparkSession.read.parquet(folder)
    counts = ranged.groupBy(pid).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        pid,
        (F.sum("__n").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"),
    )
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy(pid).orderBy(*order))
    )
    return (
        local.join(F.broadcast(offsets), pid)
        .withColumn(name, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local")).cast("bigint"))
        .drop(pid, "__local", "__offset")
    )
