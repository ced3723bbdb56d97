"""From delivered files to the fraud report.

The daily job reads tables; this step makes them from the files that the bank's
systems deliver: delimited text for transactions, workbooks for terminals and the
passport blacklist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import batch_date_of, feed_of
from cardsentry.plans.daily import Warehouse, due_dates, replay_all_batches
from cardsentry.schemas import FEED_BLACKLIST, FEED_TERMINALS, FEED_TRANSACTIONS
from cardsentry.session import new_work_dir
from cardsentry.sources.delimited import parse_delimited
from cardsentry.sources.tables import RawTables
from cardsentry.sources.xlsx import BLACKLIST_COLUMNS, TERMINAL_COLUMNS, excel_date, parse_workbooks


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _empty_as_null(df: DataFrame) -> DataFrame:
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in df.columns])


def transactions_in(files: DataFrame) -> DataFrame:
    """The rows of the transaction files among ``files``; empty fields are NULL."""
    return _empty_as_null(parse_delimited(files.where(feed_of() == FEED_TRANSACTIONS)))


def terminals_in(files: DataFrame) -> DataFrame:
    """The rows of the terminal workbooks among ``files``; empty cells are NULL."""
    return _empty_as_null(parse_workbooks(files.where(feed_of() == FEED_TERMINALS), TERMINAL_COLUMNS))


def blacklist_in(files: DataFrame) -> DataFrame:
    """The entries of the passport blacklist workbooks among ``files``; empty cells are NULL."""
    rows = _empty_as_null(parse_workbooks(files.where(feed_of() == FEED_BLACKLIST), BLACKLIST_COLUMNS))
    return rows.select(excel_date("date").alias("entry_date"), "passport", "file_name")


def load_delivered_files(
    files: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    card_holders: DataFrame,
    warehouse: Warehouse,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Take all dates that are due from their files into the warehouse; returns the fraud report.

    ``files`` is the delivery folder as ``file_name`` and ``content``.  Files of dates
    that are already in the ledger are not parsed again.  A ``listing`` of the folder
    (``file_name`` and ``size_bytes``) adds what ``files`` lacks: Spark's binary file
    source leaves out empty files.
    """
    sizes = listing if listing is not None else files.select(
        "file_name", F.octet_length("content").cast("bigint").alias("size_bytes")
    )
    work = new_work_dir(files.sparkSession, "delivered-files")
    listing = _stored(sizes, f"{work}/listing")
    due = files.where(batch_date_of().isin(due_dates(listing, warehouse.ledger_dates())))
    feeds = RawTables(
        # Each date reads its part of the feeds, so files are parsed once and their rows stored.
        txn_feed=_stored(transactions_in(due), f"{work}/transactions"),
        terminal_snapshots=_stored(terminals_in(due), f"{work}/terminals"),
        blacklist_feed=_stored(blacklist_in(due), f"{work}/blacklist"),
        cards=cards, accounts=accounts, card_holders=card_holders, feed_files=listing,
    )
    return replay_all_batches(files.sparkSession, feeds, warehouse)
