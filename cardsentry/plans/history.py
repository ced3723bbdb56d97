"""Building the terminal history by applying snapshots date by date.

Each applied date's full history is written to its own folder and read back
before the next date, so every step starts from committed state and the
plan never grows with the number of dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions.columns import date_literal
from cardsentry.operators.scd2 import apply_snapshot, empty_history
from cardsentry.schemas import TERMINAL_HISTORY


def history_path(folder: str, batch_date: dt.date) -> str:
    return f"{folder.rstrip('/')}/batch_date={batch_date.isoformat()}"


def read_history(spark: SparkSession, folder: str, batch_date: dt.date | None) -> DataFrame:
    """The history as persisted after ``batch_date``; empty before the first date."""
    if batch_date is None:
        return empty_history(spark)
    return spark.read.schema(TERMINAL_HISTORY).parquet(history_path(folder, batch_date))


def build_terminal_history(
    spark: SparkSession,
    staged_snapshots: DataFrame,
    dates: list[dt.date],
    folder: str,
    start: DataFrame | None = None,
) -> DataFrame:
    """Apply the snapshot of every date in ascending order, persisting after each date.

    ``staged_snapshots`` is :func:`cardsentry.operators.staging.stage_terminal_snapshots`;
    ``start`` an earlier history to continue from (empty by default).
    """
    history = start if start is not None else empty_history(spark)
    for d in sorted(dates):
        snapshot = staged_snapshots.where(F.col("batch_date") == date_literal(d))
        apply_snapshot(history, snapshot, d).write.mode("overwrite").parquet(history_path(folder, d))
        history = read_history(spark, folder, d)
    return history
