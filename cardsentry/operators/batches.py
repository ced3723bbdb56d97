"""Picking dated feed files out of a delivery-folder listing.

A listing is any DataFrame with ``file_name`` and ``size_bytes``; it can come
from :func:`cardsentry.sources.listing.list_folder` or from a catalogued table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import FEED_FILE_PATTERN, date_from_ddmmyyyy, feed_of
from cardsentry.schemas import FEEDS


def scan_dated_batch(listing: DataFrame) -> DataFrame:
    """Feed files of the listing with their feed and business date.

    A name must be exactly ``FEED_DDMMYYYY.EXT`` or ``FEED_DDMMYYYY_N.EXT``
    with the feed's own extension and a real calendar date; anything else
    (temporary uploads, impossible dates, unrelated files) is left out.
    """
    digits = F.regexp_extract("file_name", FEED_FILE_PATTERN, 2)
    return (
        listing.select(
            "file_name",
            feed_of("file_name").alias("feed"),
            date_from_ddmmyyyy(F.when(digits != "", digits)).alias("batch_date"),
            F.col("size_bytes").cast("bigint").alias("size_bytes"),
        )
        .where(F.col("feed").isNotNull() & F.col("batch_date").isNotNull())
    )


def batch_completeness(listing: DataFrame) -> DataFrame:
    """One row per business date: the feeds still missing and whether the date is complete.

    A feed has arrived for a date when one of its files for that date is not
    empty.  The per-date set holds at most the three feed names.
    """
    arrived = (
        scan_dated_batch(listing)
        .groupBy("batch_date")
        .agg(F.collect_set(F.when(F.col("size_bytes") > 0, F.col("feed"))).alias("arrived"))
    )
    all_feeds = F.array(*[F.lit(f) for f in FEEDS])
    return arrived.select(
        "batch_date",
        F.array_sort(F.array_except(all_feeds, F.col("arrived"))).alias("missing_feeds"),
    ).withColumn("complete", F.size("missing_feeds") == 0)


def complete_dates(listing: DataFrame) -> DataFrame:
    """The complete business dates of a listing, one row each."""
    return batch_completeness(listing).where("complete").select("batch_date")
