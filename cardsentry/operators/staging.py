"""Typed staging of the three daily feeds.

Staging keeps what was delivered: text passes through unchanged, rows are
only typed and dated by the business date in their file name.  Transaction
rows that cannot be typed are kept with the reason, so that they can be
quarantined instead of silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import (
    batch_date_of,
    is_amount_text,
    is_timestamp_text,
    parse_amount,
    parse_timestamp,
)
from cardsentry.schemas import REJECT_BAD_AMOUNT, REJECT_BAD_DATE, REJECT_MISSING_ID

STAGED_TRANSACTION_COLUMNS = [
    "transaction_id", "transaction_date", "amount", "card_num", "oper_type",
    "oper_result", "terminal", "batch_date", "file_name", "reject_reason",
]


def typed_transactions(txn_feed: DataFrame) -> DataFrame:
    """Every feed row with typed time and amount, its batch date, reason and raw text.

    Checks run in order: a missing or empty id, then a time that is not
    ``YYYY-MM-DD HH:MM:SS`` or no real calendar time, then an amount that is
    not digits with an optional minus and one or two decimals after a comma
    or dot.  The first failed check names the reason; typed fields of a
    rejected row are NULL.
    """
    tid = F.col("transaction_id")
    reason = (
        F.when(tid.isNull() | (tid == ""), F.lit(REJECT_MISSING_ID))
        .when(~is_timestamp_text("transaction_date"), F.lit(REJECT_BAD_DATE))
        .when(~is_amount_text("amount"), F.lit(REJECT_BAD_AMOUNT))
    )
    valid = F.col("reject_reason").isNull()
    return (
        txn_feed.select(
            "transaction_id",
            F.col("transaction_date").alias("raw_transaction_date"),
            F.col("amount").alias("raw_amount"),
            "card_num", "oper_type", "oper_result", "terminal", "file_name",
            batch_date_of("file_name").alias("batch_date"),
            reason.alias("reject_reason"),
        )
        .withColumn(
            "transaction_date", F.when(valid, parse_timestamp("raw_transaction_date"))
        )
        .withColumn("amount", F.when(valid, parse_amount("raw_amount")))
    )


def stage_transactions(txn_feed: DataFrame) -> DataFrame:
    """Typed staging rows of the transaction feed, one per delivered row, rejects marked."""
    return typed_transactions(txn_feed).select(*STAGED_TRANSACTION_COLUMNS)


def valid_staged(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("reject_reason").isNull())


def stage_terminal_snapshots(terminal_snapshots: DataFrame) -> DataFrame:
    """One snapshot per business date: distinct listed rows, NULL ids dropped.

    Exact repeats within a date collapse; an id listed with two different
    attribute sets keeps both rows, text exactly as delivered.
    """
    return (
        terminal_snapshots.where(F.col("terminal_id").isNotNull())
        .select(
            batch_date_of("file_name").alias("batch_date"),
            "terminal_id", "terminal_type", "terminal_city", "terminal_address",
        )
        .distinct()
    )


def stage_blacklist(blacklist_feed: DataFrame) -> DataFrame:
    """Distinct (batch date, passport, entry date) of the accumulated blacklist files.

    Every delivered entry stays, NULL passports included; a row repeated
    within one file counts once, the same entry in a later file once more.
    """
    return (
        blacklist_feed.select(
            batch_date_of("file_name").alias("batch_date"),
            "passport",
            "entry_date",
        )
        .distinct()
    )
