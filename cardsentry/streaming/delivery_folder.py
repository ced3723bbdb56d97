"""Takes in a delivery folder as a stream of files that arrive in any order.

Every micro-batch adds its files to those received so far, which also holds the files of
dates that are not complete yet.  Then all dates that are due are run.  A date is due again,
with all later ones, if it became complete after them or if a further file came for it.  So
what the warehouse holds depends on which files have arrived, never on their order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.batches import scan_dated_batch
from cardsentry.plans.daily import Warehouse, read_report
from cardsentry.plans.deliveries import load_delivered_files

FILES = "file_name string, content binary"


def _reopen_changed_dates(files: DataFrame, warehouse: Warehouse) -> None:
    """Open the first loaded date that has files the ledger lacks, and all later ones, again."""
    done = warehouse.ledger_dates()
    taken_in = warehouse.read("ingest_ledger", done).select("file_name")
    listing = files.select("file_name", F.octet_length("content").cast("bigint").alias("size_bytes"))
    further = scan_dated_batch(listing).where(F.col("batch_date").isin(done)).join(taken_in, "file_name", "left_anti")
    first = further.agg(F.min("batch_date")).first()[0]
    for date in reversed(done):
        if first is not None and date >= first:
            warehouse.reopen(date)


def follow_delivery_folder(
    files: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    card_holders: DataFrame,
    warehouse: Warehouse,
    work: str,
    on_batch: Callable[[int], None] | None = None,
) -> DataFrame:
    """Take in every file that has arrived, and return the fraud report.

    ``files`` is a stream of ``file_name`` and ``content``, each file once.  ``work`` keeps the
    stream's progress and the files received; call again with the same folder to go on.  A
    micro-batch that was stopped runs again as a whole and replaces what it wrote.
    ``on_batch`` is called with each one's number once its files are received.
    """
    spark = files.sparkSession

    def take_in(arrived: DataFrame, number: int) -> None:
        arrived.select("file_name", "content").write.mode("overwrite").parquet(f"{work}/received/batch={number}")
        if on_batch is not None:
            on_batch(number)
        received = spark.read.schema(FILES).parquet(f"{work}/received").select("file_name", "content")
        _reopen_changed_dates(received, warehouse)
        load_delivered_files(received, cards, accounts, card_holders, warehouse)

    query = (
        files.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{work}/progress")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_report(warehouse)
