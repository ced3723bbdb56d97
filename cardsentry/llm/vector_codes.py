"""Compresses embeddings to a few bytes: one codebook index for each part of a vector.

A part is compared with its codebook's entries in a Walsh-Hadamard basis.  The transform
multiplies every squared distance by its width, and orders the numbers from slow to fast
changes along the part, so the first few often show that an entry is too far away.  All
numbers are integers, and every index and distance is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.vectors import (
    add_by_group, integer_vectors, matrix, total_by_group, with_results,
)

#: Pairs of a part and an entry that are compared at once.
AT_ONCE = 1_000_000


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The unscaled transform along the last axis, whose length is a power of two."""
    width, half = x.shape[-1], 1
    while half < width:
        pairs = x.reshape(*x.shape[:-1], -1, 2, half)
        x = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], -2)
        x, half = x.reshape(*x.shape[:-3], width), 2 * half
    return x


def walsh(x: np.ndarray) -> np.ndarray:
    """Fill the last axis up with zeros to a power of two and transform it, slow changes first."""
    width = 1 << max(0, x.shape[-1] - 1).bit_length()
    padded = np.concatenate([x, np.zeros((*x.shape[:-1], width - x.shape[-1]), np.int64)], -1)
    waves = _hadamard(np.eye(width, dtype=np.int64))
    changes = (waves[:, 1:] != waves[:, :-1]).sum(1)
    return _hadamard(padded)[..., np.argsort(changes)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, of equally near ones the first, and its squared distance."""
    step = max(1, AT_ONCE // len(entries))
    moved = walsh(entries)
    found = [_nearest(walsh(parts[i : i + step]), moved) for i in range(0, len(parts), step)]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(map(np.concatenate, zip(*found)))


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width, rows = parts.shape[1], np.arange(len(parts))
    done = min(2, width)
    apart = sum((parts[:, i, None] - entries[None, :, i]) ** 2 for i in range(done))
    # The whole distance of the entry that looks nearest so far rules others out.
    likely = apart.argmin(1)
    most = ((parts - entries[likely]) ** 2).sum(1)
    row, entry = np.nonzero(apart <= most[:, None])
    total = apart[row, entry]
    while done < width:
        upto = min(2 * done, width)
        total = total + ((parts[row, done:upto] - entries[entry, done:upto]) ** 2).sum(1)
        left = total <= most[row]
        row, entry, total, done = row[left], entry[left], total[left], upto
    # At least the likely entry is left for every part; pairs are in order of part and entry.
    starts = np.searchsorted(row, rows)
    least = np.minimum.reduceat(total, starts)
    hits = np.flatnonzero(total == least[row])
    first = hits[np.searchsorted(row[hits], rows)]
    return entry[first], least // width


@dataclass(frozen=True)
class CompressedVectors:
    """``coded``: the rows with ``code`` and ``error``; ``codebooks``: by part, entry and component."""

    coded: DataFrame
    codebooks: np.ndarray


def compress_vectors(
    rows: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    size: int = 64,
    scale: int = 4096,
    row_id: str = "vec_id",
    vector: str = "embedding",
) -> CompressedVectors:
    """Learn a codebook for each of ``parts`` equal parts of the vectors, and code every vector.

    Components count as ``floor(scale * x)``.  Codebooks start as the parts of the vectors
    with the smallest ids, NULL last.  A round replaces each entry by the floor of its
    parts' mean; one without parts stays.

    ``coded`` has the columns of ``rows`` but the vector, ``code`` (an index of two hex
    digits for each part) and ``error``, the squared distance between the vector and what
    its code stands for; those replace columns of the same names.  Rows drop out if the
    vector is NULL, has another size than ``size`` or a component that is NULL or not
    finite.  Repeated rows are vectors like any other.  With fewer vectors than
    ``entries``, each starts one; an empty table gives no rows and empty codebooks.  Scaled
    components that could overflow 64 bits when squared (2^27 or more for parts of 8)
    raise an error.
    """
    if size % parts or not 1 <= entries <= 256:
        raise ValueError("size must be a multiple of parts, and entries from 1 to 256")
    spark, width = rows.sparkSession, size // parts
    limit = (1 << 30) // (1 << (width - 1).bit_length())
    vectors = integer_vectors(rows, vector, size, scale)
    first = vectors.orderBy(F.col("row")[row_id].asc_nulls_last(), "components").limit(entries)
    start = np.array([r[0] for r in first.select("components").collect()], np.int64)
    books = start.reshape(-1, parts, width).transpose(1, 0, 2)

    def cut(column: pa.ListArray) -> np.ndarray:
        return matrix(column, size, limit).reshape(-1, parts, width)

    for _ in range(rounds if len(start) else 0):

        def add_up(counts: np.ndarray, sums: np.ndarray, column: pa.ListArray, books=books) -> None:
            pieces = cut(column)
            for p, book in enumerate(books):
                entry = nearest_entries(pieces[:, p], book)[0]
                add_by_group(counts, sums, p * len(book) + entry, pieces[:, p])

        counts, sums = total_by_group(vectors, parts * len(start), width, add_up)
        means = (sums // np.maximum(counts, 1)[:, None]).reshape(books.shape)
        books = np.where(counts.reshape(*books.shape[:2], 1) > 0, means, books)

    def find(column: pa.ListArray) -> list[pa.Array]:
        pieces = cut(column)
        found = [nearest_entries(pieces[:, p], book) for p, book in enumerate(books)]
        codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
        errors = sum(distance for _, distance in found)
        return [pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)]

    return CompressedVectors(with_results(vectors, {"code": "string", "error": "long"}, find), books)
