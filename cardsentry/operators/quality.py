"""Data-quality checks: keys, references and text widths.

The warehouse's Parquet tables cannot enforce keys or column widths, so
these jobs report what a constraint would have refused.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.schemas import TEXT_LIMIT_DEFAULT, TEXT_LIMITS


def key_checks(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Three rows for one table: NULL keys, exact repeats, and keys with two or more distinct rows."""
    cols = table.columns
    groups = table.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    stats = groups.agg(
        F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(0)).alias("null_key"),
        F.sum(F.col("n") - 1).alias("repeated_row"),
    )
    conflicts = (
        groups.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .agg(F.count_if(F.col("rows") >= 2).alias("conflicting_key"))
    )
    one = _join_one_row(stats, conflicts)
    return one.select(
        F.lit(table_name).alias("table_name"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("check_name"),
                        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("violations"),
                    )
                    for c in ("null_key", "repeated_row", "conflicting_key")
                ]
            )
        ).alias("c"),
    ).select("table_name", "c.check_name", "c.violations")


def _join_one_row(a: DataFrame, b: DataFrame) -> DataFrame:
    """Side by side two global aggregates, each exactly one row."""
    return a.withColumn("__one", F.lit(1)).join(
        F.broadcast(b.withColumn("__one", F.lit(1))), "__one"
    ).drop("__one")


def master_data_checks(cards: DataFrame, accounts: DataFrame, card_holders: DataFrame) -> DataFrame:
    """Nine rows: each master table against each key rule."""
    return reduce(
        DataFrame.unionByName,
        [
            key_checks(cards, "cards", "card_num"),
            key_checks(accounts, "accounts", "account"),
            key_checks(card_holders, "card_holders", "client_id"),
        ],
    )


def _orphans(rows: DataFrame, key: str, ref: str, target: DataFrame, target_key: str, name: str) -> DataFrame:
    r = rows.where(F.col(ref).isNotNull()).select(
        F.col(key).alias("key_value"), F.col(ref).alias("ref_value")
    )
    t = target.where(F.col(target_key).isNotNull()).select(F.col(target_key).alias("ref_value"))
    return (
        r.join(t, "ref_value", "left_anti")
        .select(F.lit(name).alias("check_name"), "key_value", "ref_value")
        .distinct()
    )


def orphan_references(
    cards: DataFrame,
    accounts: DataFrame,
    card_holders: DataFrame,
    fact: DataFrame,
    terminal_snapshots: DataFrame,
) -> DataFrame:
    """References that lead nowhere, exact text, NULL references skipped."""
    return reduce(
        DataFrame.unionByName,
        [
            _orphans(cards, "card_num", "account", accounts, "account", "card_without_account"),
            _orphans(accounts, "account", "client", card_holders, "client_id", "account_without_holder"),
            _orphans(fact, "trans_id", "card_num", cards, "card_num", "transaction_unknown_card"),
            _orphans(
                fact, "trans_id", "terminal", terminal_snapshots, "terminal_id",
                "transaction_unknown_terminal",
            ),
        ],
    )


def length_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and text column: rows longer than the warehouse width, and the longest length.

    Each table is scanned once; lengths count characters, not bytes.
    """
    parts = []
    for name, df in tables.items():
        text_cols = [
            f.name for f in df.schema.fields
            if f.dataType.typeName() == "string" and f.name != "file_name"
        ]
        if not text_cols:
            continue
        aggs = []
        for c in text_cols:
            limit = TEXT_LIMITS.get(c, TEXT_LIMIT_DEFAULT)
            ln = F.char_length(F.col(c))
            aggs.append(F.count_if(ln > limit).alias(f"{c}__rows"))
            aggs.append(F.max(F.when(ln > limit, ln)).alias(f"{c}__max"))
        wide = df.agg(*aggs)
        long = wide.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col(f"{c}__rows").cast("bigint").alias("rows"),
                            F.col(f"{c}__max").cast("int").alias("max_length"),
                        )
                        for c in text_cols
                    ]
                )
            ).alias("v")
        ).select(F.lit(name).alias("table_name"), "v.column_name", "v.rows", "v.max_length")
        parts.append(long.where(F.col("rows") > 0))
    return reduce(DataFrame.unionByName, parts)
