"""Packs documents into as few token sequences of a fixed length as it can.

Only the length of a document matters for where it fits, and there are no more lengths than
tokens in a sequence.  So Spark counts the documents of each length, a plan is made from
these counts alone, and every document finds its place in the plan by its rank among those
of its length.  The plan's size depends on the sequence length, not on the corpus.

The plan fills one sequence at a time, best two fit: greedily, the longest document that
still fits first; then the smallest document in it gives way to two that fill more of the
sequence together, if there are any.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.bpe import SPLIT_PATTERN, read_ranks
from cardsentry.llm.common import slices
from cardsentry.session import stored

#: A run of white space and the word after it, or the white space at a text's end.
CHUNK = re.compile(r"[ \t\r\n]*[^ \t\r\n]+|[ \t\r\n]+")
#: White space, by any definition, that ``CHUNK`` doesn't know.
OTHER_SPACE = re.compile(r"[^\S \t\r\n]")
#: Distinct chunks whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 300_000
#: Bits of a rank within a length, in the keys by which documents find their place.
RANK_BITS = 48


class ChunkIds(dict):
    """The token ids of chunks of text, as bytes of little-endian 32-bit numbers.

    The split pattern never joins what stands before white space with it, so a text's ids
    are those of its chunks, most of which have been seen before.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.split = regex.compile(SPLIT_PATTERN).findall
        # It gets single pre-tokens: its own split fails on very long white space.
        whole = tiktoken.Encoding("pre-tokens", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.merged = whole.encode_ordinary

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = array("I", chain.from_iterable(map(self.merged, self.split(chunk)))).tobytes()
        if len(chunk) <= 100:
            self[chunk] = ids
        return ids

    def of(self, text: str) -> bytes:
        chunks = self.split(text) if OTHER_SPACE.search(text) else CHUNK.findall(text)
        return b"".join(map(self.__getitem__, chunks))


@lru_cache(maxsize=1)
def _chunk_ids(content: bytes) -> ChunkIds:
    """One for each Python worker, which later tasks use again."""
    return ChunkIds({base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())})


def token_pieces(
    docs: DataFrame, rank_file: str, size: int, end_id: int = 0, with_ids: bool = True
) -> DataFrame:
    """Cut every document's ids, with ``end_id`` after them, into pieces of at most ``size``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers), on request
    ``ids``, and ``task`` and ``rank``, which number the pieces of each length.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, rank_file))
    whole = 4 * size

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, task = _chunk_ids(ranks.value).of, TaskContext.get().partitionId()
        seen, end = [0] * (size + 1), np.array([end_id], "<u4").tobytes()
        for part in (part for batch in batches for part in slices(batch, 1)):
            rows, pieces = [], []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                ids = ids_of(text.as_py() or "") + end
                # The rest that doesn't fill a sequence comes first.
                cuts = [0, *range(len(ids) % whole or whole, len(ids) + 1, whole)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    length = (b - a) // 4
                    rows.append((doc_id, piece, a // 4, length, zlib.crc32(ids[a:b]), task, seen[length]))
                    seen[length] += 1
                    pieces.append(ids[a:b])
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
            if with_ids:
                ends = np.cumsum([0, *map(len, pieces)]) // 4
                flat = np.frombuffer(b"".join(pieces), "<i4")
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long"
    schema += ", ids array<int>" if with_ids else ""
    names = [column.split()[0] for column in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of_batches, schema)


def packing_plan(counts: np.ndarray, size: int) -> np.ndarray:
    """Where the documents of each length go, if ``counts[n]`` have length ``n``.

    Each row of the result places a run of documents of one length: the length, the rank of
    the run's first document, how many of them each sequence takes, the run's first sequence
    and where in it the first document starts.  Rows are in order of length and rank.

    A filled sequence is repeated as long as the lengths in it last, which is what filling
    one sequence after another would give.  So the number of steps is bounded by ``size``
    times its logarithm, however many documents there are.
    """
    left, placed, plan, sequence = counts.astype(np.int64), np.zeros(size + 1, np.int64), [], 0
    lengths = np.arange(size + 1)

    def longest_fits() -> np.ndarray:
        return np.maximum.accumulate(np.where(left > 0, lengths, 0))

    left[0] = 0
    fits = longest_fits()
    while fits[size]:
        needed: dict[int, int] = {}
        gap = size
        while n := int(fits[gap]):
            needed[n] = int(min(left[n], gap // n))
            left[n] -= needed[n]
            gap -= n * needed[n]
            if not left[n]:
                fits = longest_fits()
        uses = dict(needed)
        smallest = min(uses)
        if gap and (pair := _tighter_pair(left, fits, smallest, smallest + gap)):
            uses[smallest] -= 1
            left[smallest] += 1
            for n in pair:
                uses[n] = uses.get(n, 0) + 1
                left[n] -= 1
        # Filling it again takes the same turns while every length has enough documents left.
        again = min((int(left[n]) - max(u, needed.get(n, 0))) // u + 1 for n, u in uses.items() if u)
        repeats = 1 + max(0, again)
        start = 0
        for n, u in uses.items():
            if u:
                plan.append((n, placed[n], u, sequence, start))
                placed[n] += u * repeats
                left[n] -= u * (repeats - 1)
                start += n * u
        sequence += repeats
        fits = longest_fits()
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def _tighter_pair(left: np.ndarray, fits: np.ndarray, least: int, most: int) -> tuple[int, int] | None:
    """Two unpacked lengths whose sum is the greatest up to ``most``, if it exceeds ``least``."""
    first = np.flatnonzero(left[: most])
    second = fits[most - first]
    # The second of two equal lengths needs another document; else the next shorter length.
    alone = (second == first) & (left[first] < 2)
    second = np.where(alone, fits[np.maximum(first - 1, 0)], second)
    total = np.where(second > 0, first + second, 0)
    if not len(total) or total.max() <= least:
        return None
    best = total.argmax()
    return int(first[best]), int(second[best])


def pack_documents(
    docs: DataFrame, rank_file: str, size: int = 2048, end_id: int = 0, with_ids: bool = True
) -> DataFrame:
    """Tokenize whole documents and give every piece its place in a sequence.

    ``rank_file`` has a base64 token and its rank, which is its id, on each line.
    Takes ``doc_id`` and ``text``; other columns are ignored.  Every document ends with
    ``end_id``.  Only documents longer than ``size`` are cut; all their pieces but the first
    fill a sequence.  Returns the columns of ``token_pieces`` but its numbering, and
    ``sequence_id`` (from 0, gapless) and ``offset``, where the piece starts in it.

    NULL and empty texts are one piece with ``end_id`` alone.  Repeated rows and rows without
    an id are packed like any other; an empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, rank_file, size, end_id, with_ids), "token-pieces")
    counts = stored(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "token-piece-counts")
    by_length = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()  # one row per length
    of_length = np.zeros(size + 1, np.int64)
    for row in by_length:
        of_length[row["length"]] = row["n"]
    plan = docs.sparkSession.sparkContext.broadcast(packing_plan(of_length, size))

    # The pieces of one length that earlier tasks made; a length has one row per task.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("rank"))
    others = [c for c in pieces.columns if c not in ("task", "rank", "length")]
    ranked = ranked.select("length", "rank", *others)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, rank, uses, sequence, start = plan.value.T
        keys = (length << RANK_BITS) + rank
        for batch in batches:
            own, at = (batch.column(i).to_numpy() for i in (0, 1))
            run = np.searchsorted(keys, (own << RANK_BITS) + at, "right") - 1
            turn, place = np.divmod(at - rank[run], uses[run])
            found = [pa.array(sequence[run] + turn), pa.array(start[run] + place * own)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], batch.column(0), *found],
                names=[*others, "length", "sequence_id", "offset"],
            )

    kinds = ", ".join(f"{c} {t}" for c, t in pieces.select(*others, "length").dtypes)
    return ranked.mapInArrow(of_batches, f"{kinds}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids``, the token ids of each sequence from ``pack_documents``.

    A sequence's pieces meet in one task; together they hold one sequence of tokens at most.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(pieces["ids"]).alias("ids"))
