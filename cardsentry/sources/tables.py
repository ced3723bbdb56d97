"""Reading the raw input tables of the warehouse from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardsentry.schemas import RAW_TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, ``<folder>/<name>.parquet``, with its columns in the documented order."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = RAW_TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class RawTables:
    """The seven raw inputs: three feeds, three master tables and the delivery listing."""

    txn_feed: DataFrame
    terminal_snapshots: DataFrame
    blacklist_feed: DataFrame
    cards: DataFrame
    accounts: DataFrame
    card_holders: DataFrame
    feed_files: DataFrame


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """All raw inputs from one folder."""
    return RawTables(**{name: read_table(spark, folder, name) for name in RAW_TABLES})
