"""Small helpers that the training-data operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Characters of text that an Arrow function handles at once, so that memory
#: follows this figure and the longest text, not the rows in an Arrow batch.
SLICE_CHARS = 4_000_000


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """One table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def utf8(text: Column) -> Column:
    """The UTF-8 bytes of a text; NULL counts as empty."""
    return F.encode(F.coalesce(text, F.lit("")), "UTF-8")


def slices(batch: pa.RecordBatch, text_column: int) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch into runs of rows that hold about ``SLICE_CHARS`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_pylist()
    start = total = 0
    for row, size in enumerate(sizes):
        if row > start and total + size > SLICE_CHARS:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The numbers of each row of a list column; a NULL list is empty."""
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        yield values[start:end]
