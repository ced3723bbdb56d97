"""Keeps rows that break declared rules out of a table, and says why.

Parquet tables enforce no keys and no widths.  Here each row is judged before it is written:
rows without a reason against them are accepted unchanged, the others are held back whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.schemas import TEXT_LIMIT_DEFAULT, TEXT_LIMITS

REASONS = "reasons"


def judged_rows(table: DataFrame, key: str) -> DataFrame:
    """Every distinct row with ``reasons``, the rules it breaks; empty if it is accepted.

    ``null_key``: its key is NULL.  ``conflicting_key``: another distinct row has the same key;
    nothing says which is right, so all of them are held back.  ``too_long``: a text is longer
    than the warehouse allows.  A column ``reasons`` of the table is replaced.
    """
    rows = table.drop(REASONS).distinct()
    conflicts = rows.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(
        F.col(key).alias("conflicting")
    )
    texts = [c for c, kind in rows.dtypes if kind == "string"]
    too_long = reduce(
        lambda a, b: a | b,
        [F.char_length(c) > TEXT_LIMITS.get(c, TEXT_LIMIT_DEFAULT) for c in texts], F.lit(False),
    )
    broken = {
        "null_key": F.col(key).isNull(), "conflicting_key": F.col("conflicting").isNotNull(), "too_long": too_long,
    }
    reasons = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in broken.items()]))
    return rows.join(conflicts, F.col(key) == F.col("conflicting"), "left").select(
        *rows.columns, reasons.alias(REASONS)
    )


def write_judged(judged: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Write the accepted rows, and beside them those held back with their reasons.

    Both tables are replaced, so running again adds nothing.  Pass ``judged`` stored.
    """
    judged.where(F.size(REASONS) == 0).drop(REASONS).write.mode("overwrite").parquet(accepted_path)
    judged.where(F.size(REASONS) > 0).write.mode("overwrite").parquet(quarantine_path)


def held_back_by_key(quarantined: DataFrame, table_name: str, key: str) -> DataFrame:
    """How many rows of each key were held back for each reason."""
    return quarantined.select(F.col(key).alias("key_value"), F.explode(REASONS).alias("reason")).groupBy(
        "key_value", "reason"
    ).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), "key_value", "reason", "rows"
    )
