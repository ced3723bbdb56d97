"""Whole-number vectors, the input of the operators that cluster and compress embeddings.

Whole numbers make every distance and mean exact, so results don't depend on how Spark
deals out the rows or in which order it adds them up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.session import stored


def integer_vectors(rows: DataFrame, vector: str, size: int, scale: int) -> DataFrame:
    """Store every usable row as ``row``, its other columns, and ``components``.

    A component ``x`` becomes the integer ``floor(scale * x)``, calculated in double
    precision.  Rows drop out if their vector is NULL, hasn't exactly ``size`` components
    or has one that is NULL, NaN or infinite.
    """
    x = F.col(vector)
    unusable = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    others = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != vector])
    kept = rows.where((F.size(x) == size) & ~unusable).select(
        others.alias("row"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("components"),
    )
    return stored(kept, "vectors")


def matrix(column: pa.ListArray, size: int, limit: int) -> np.ndarray:
    """The vectors of an Arrow column as rows; refuses components of ``limit`` or more.

    Beyond the limit, squared distances could leave the range of 64-bit integers.
    """
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    if rows.size and (rows.max() >= limit or rows.min() <= -limit):
        raise ValueError(f"scaled vector components must lie between {-limit} and {limit}")
    return rows


def with_results(vectors: DataFrame, kinds: dict[str, str], find: Callable) -> DataFrame:
    """The other columns of every row and the columns that ``find`` makes of its components.

    ``find`` takes an Arrow column and returns the new columns, named and typed by
    ``kinds``.  They replace columns of the same names.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *find(batch.column(1))], names=["row", *kinds]
            )

    row = vectors.schema["row"].dataType
    made = ", ".join(f"`{name}` {kind}" for name, kind in kinds.items())
    found = vectors.mapInArrow(of_batches, f"row {row.simpleString()}, {made}")
    others = [F.col(f"row.`{c}`") for c in row.fieldNames() if c not in kinds]
    return found.select(*others, *kinds)


def total_by_group(
    vectors: DataFrame, groups: int, width: int, add_up: Callable[[np.ndarray, np.ndarray, pa.ListArray], None]
) -> tuple[np.ndarray, np.ndarray]:
    """The number of members and the sum of the vectors of each of ``groups`` groups.

    ``add_up(counts, sums, column)`` adds an Arrow column of vectors to the totals.  Each
    task sends one row per group, so what is shuffled and what reaches the driver follow
    the number of groups, not that of vectors.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(groups, np.int64), np.zeros((groups, width), np.int64)
        for batch in batches:
            add_up(counts, sums, batch.column(0))
        used = np.flatnonzero(counts)
        totals = np.column_stack([counts, sums])[used]
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(list(totals), pa.list_(pa.int64()))], names=["id", "totals"]
        )

    parts = vectors.select("components").mapInArrow(of_batches, "id long, totals array<long>")
    places = parts.select("id", F.posexplode("totals").alias("at", "value"))
    totals = np.zeros((groups, width + 1), np.int64)
    for row in places.groupBy("id", "at").agg(F.sum("value").alias("value")).collect():
        totals[row["id"], row["at"]] = row["value"]
    return totals[:, 0], totals[:, 1:]


def add_by_group(counts: np.ndarray, sums: np.ndarray, group: np.ndarray, rows: np.ndarray) -> None:
    """Add every row to the count and the sum of its group."""
    order = np.argsort(group, kind="stable")
    found, starts = np.unique(group[order], return_index=True)
    if len(found):
        counts[found] += np.diff(starts, append=len(group))
        sums[found] += np.add.reduceat(rows[order], starts, axis=0)
