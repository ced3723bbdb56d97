"""How the accumulated passport blacklist changes from delivery to delivery.

Each blacklist file repeats all earlier entries and adds new ones, but a
later file can drop a passport or show an earlier date for it.  These
reports work on staged rows reduced to one row per (passport, batch), which
is bounded by the number of delivery dates per passport.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.columns import date_literal


def _per_passport_batch(staged_blacklist: DataFrame) -> DataFrame:
    return (
        staged_blacklist.where(F.col("passport").isNotNull())
        .groupBy("passport", "batch_date")
        .agg(F.min("entry_date").alias("min_entry"))
    )


def blacklist_daily_changes(staged_blacklist: DataFrame) -> DataFrame:
    """Per delivery: passports listed, newly added, dropped since the previous delivery, backdated."""
    pb = _per_passport_batch(staged_blacklist)
    batches = pb.select("batch_date").distinct()
    # The delivery dates are one row per day; ordering them needs one small task.
    next_batch = batches.select(
        "batch_date", F.lead("batch_date").over(Window.orderBy("batch_date")).alias("next_batch")
    )
    w = Window.partitionBy("passport").orderBy("batch_date")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    flagged = (
        pb.join(F.broadcast(next_batch), "batch_date")
        .withColumn("prev_min", F.min("min_entry").over(earlier))
        .withColumn("is_first", F.row_number().over(w) == 1)
        .withColumn("passport_next", F.lead("batch_date").over(w))
    )
    per_batch = flagged.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if("is_first").alias("added"),
        F.count_if(F.col("min_entry") < F.col("prev_min")).alias("backdated"),
    )
    drops = (
        flagged.where(
            F.col("next_batch").isNotNull()
            & ~F.col("passport_next").eqNullSafe(F.col("next_batch"))
        )
        .groupBy(F.col("next_batch").alias("batch_date"))
        .agg(F.count(F.lit(1)).alias("dropped"))
    )
    return (
        per_batch.join(drops, "batch_date", "left")
        .select(
            "batch_date", "listed", "added",
            F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"),
            "backdated",
        )
    )


def backdated_blacklist_entries(staged_blacklist: DataFrame, blacklist_fact: DataFrame) -> DataFrame:
    """Passports delivered with two or more listing dates: loaded, earliest and first-batch dates."""
    per = (
        staged_blacklist.where(F.col("passport").isNotNull())
        .groupBy("passport")
        .agg(
            F.count_distinct("entry_date").alias("dates"),
            F.min("entry_date").alias("earliest_date"),
            F.min("batch_date").alias("first_batch"),
        )
        .where(F.col("dates") >= 2)
    )
    loaded = blacklist_fact.select(
        F.col("passport_num").alias("passport"), F.col("entry_dt").alias("loaded_date")
    )
    return per.join(loaded, "passport", "left").select(
        "passport", "loaded_date", "earliest_date", "dates", "first_batch"
    )


def blacklist_as_of(staged_blacklist: DataFrame, as_of: dt.date = dt.date(2021, 3, 5)) -> DataFrame:
    """Passports on the blacklist on ``as_of``, known from files delivered by then."""
    d = date_literal(as_of)
    return (
        staged_blacklist.where(F.col("passport").isNotNull() & (F.col("batch_date") <= d))
        .groupBy("passport")
        .agg(F.min("entry_date").alias("listed_on"))
        .where(F.col("listed_on") <= d)
    )
