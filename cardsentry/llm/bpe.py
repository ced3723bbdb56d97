"""Byte-level BPE encoding and decoding with a given rank file.

A text is cut into pre-tokens.  Most pre-tokens are entries of the vocabulary:
a minimal perfect hash finds those in one probe.  The others are merged from
their bytes, a linked list whose next merge a heap supplies.
"""

from __future__ import annotations

import base64
import heapq
import itertools
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import lists, slices

#: The split pattern of the rank files.  White space is the Unicode property; ``\s`` of
#: the ``regex`` module would add the separators U+001C to U+001F.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The multiplier that mixes hashes, and the width of its products.
GOLDEN, MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1
#: Distinct pre-tokens whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 600_000


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash: every key has a slot of its own, and no slot is free.

    Keys fall into small buckets.  Each bucket has a displacement that sends
    all its keys to slots no other bucket uses.
    """

    seed: int
    displacements: np.ndarray
    slots: int

    def slot(self, key: bytes) -> int:
        h = xxhash.xxh3_64_intdigest(key, self.seed)
        x = (h + int(self.displacements[h % len(self.displacements)]) * GOLDEN) & MASK
        return (((x ^ x >> 32) * GOLDEN & MASK) >> 32) % self.slots

    @classmethod
    def of(cls, keys: list[bytes]) -> PerfectHash:
        """Place the largest buckets first; take another seed if one can't be placed."""
        n, most = len(keys), 1000 * len(keys)
        for seed in itertools.count():
            buckets: list[list[int]] = [[] for _ in range(n // 4 + 1)]
            for key in keys:
                h = xxhash.xxh3_64_intdigest(key, seed)
                buckets[h % len(buckets)].append(h)
            free, shifts = np.ones(n, bool), np.zeros(len(buckets), np.int64)
            for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
                hashes, first, tried = np.array(buckets[b], np.uint64)[:, None], 0, 64
                while first < most:
                    x = hashes + np.arange(first, first + tried, dtype=np.uint64) * np.uint64(GOLDEN)
                    x = (x ^ x >> np.uint64(32)) * np.uint64(GOLDEN)
                    at = np.sort((x >> np.uint64(32)) % np.uint64(n), axis=0)
                    fits = free[at].all(0) & (at[1:] != at[:-1]).all(0)
                    if fits.any():
                        break
                    first, tried = first + tried, min(2 * tried, 65_536)
                else:
                    break
                shifts[b] = first + fits.argmax()
                free[at[:, fits.argmax()]] = False
            else:
                return cls(seed, shifts, n)
        raise AssertionError("unreachable")


class Codec(dict):
    """Encodes and decodes by one vocabulary; as a dict it remembers pre-tokens' ids."""

    def __init__(self, ranks: dict[bytes, int], hashed: PerfectHash):
        super().__init__()
        self.hashed = hashed
        self.entries: list[tuple[bytes, int]] = [(b"", -1)] * len(ranks)
        for token, rank in ranks.items():
            self.entries[hashed.slot(token)] = (token, rank)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ranks = [ranks[bytes([b])] for b in range(256)]
        self.merges = {
            (ranks[token[:i]], ranks[token[i:]]): rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.split = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        raw = piece.encode()
        token, rank = self.entries[self.hashed.slot(raw)]
        ids = (rank,) if token == raw else self.merged(raw)
        if len(raw) <= 100:
            self[piece] = ids
        return ids

    def merged(self, raw: bytes) -> tuple[int, ...]:
        """Merge neighbours, the lowest rank first and the leftmost of equal ones."""
        ids: list[int | None] = [self.byte_ranks[b] for b in raw]
        n, merges = len(ids), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [
            (rank, i, ids[i], ids[i + 1])
            for i in range(n - 1)
            if (rank := merges.get((ids[i], ids[i + 1]))) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j] = rank, None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (new := merges.get((rank, ids[k]))) is not None:
                    heapq.heappush(heap, (new, i, rank, ids[k]))
            h = before[i]
            if h >= 0 and (new := merges.get((ids[h], rank))) is not None:
                heapq.heappush(heap, (new, h, ids[h], rank))
        return tuple(x for x in ids if x is not None)

    def encode(self, text: str) -> array:
        return array("i", itertools.chain.from_iterable(map(self.__getitem__, self.split(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The rank file's content: a base64 token and its rank on each line."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


@lru_cache(maxsize=2)
def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _codec(content: bytes, hashed: tuple) -> Codec:
    """One codec for each Python worker, which later tasks use again."""
    seed, shifts, slots = hashed
    return Codec(_ranks(content), PerfectHash(seed, np.frombuffer(shifts, np.int64), slots))


def load_vocabulary(spark: SparkSession, path: str):
    """Read a rank file and build its perfect hash once; tasks get both, a fixed few MB."""
    content = read_ranks(spark, path)
    hashed = PerfectHash.of(list(_ranks(content)))
    return spark.sparkContext.broadcast(
        (content, (hashed.seed, hashed.displacements.tobytes(), hashed.slots))
    )


def _with_columns(df: DataFrame, source: str, kinds: dict[str, str], fill) -> DataFrame:
    """Append, or replace, the columns that ``fill`` makes from the Arrow column ``source``."""
    df = df.drop(*kinds)
    at = df.columns.index(source)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *fill(batch.column(at))], names=[*batch.schema.names, *kinds]
            )

    def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return of_batches(part for batch in batches for part in slices(batch, at))

    sliced = dict(df.dtypes)[source] in ("string", "binary")
    columns = ", ".join(f"`{c}` {t}" for c, t in [*df.dtypes, *kinds.items()])
    return df.mapInArrow(in_slices if sliced else of_batches, columns)


def _encoded(codec: Codec, texts: pa.Array) -> pa.ListArray:
    ids, ends = array("i"), [0]
    for x in texts:
        ids += codec.encode(x.as_py() or "")
        ends.append(len(ids))
    flat = pa.array(np.frombuffer(ids, np.int32) if ids else np.empty(0, np.int32))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)


def _decoded(codec: Codec, ids: pa.ListArray) -> pa.Array:
    return pa.array([codec.decode(x.tolist()) for x in lists(ids)], pa.binary())


def encode(df: DataFrame, vocabulary, text: str = "text", name: str = "token_ids") -> DataFrame:
    """Append the token ids of every whole text, as an array of int.

    ``vocabulary`` comes from ``load_vocabulary``.  NULL and empty texts have no
    ids.  There are no special tokens: their names in a text are ordinary text.
    """

    def fill(texts: pa.Array) -> list[pa.Array]:
        return [_encoded(_codec(*vocabulary.value), texts)]

    return _with_columns(df, text, {name: "array<int>"}, fill)


def decode(df: DataFrame, vocabulary, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Append the bytes that the token ids stand for; NULL and no ids give no bytes.

    An id outside the vocabulary raises an error.
    """

    def fill(column: pa.Array) -> list[pa.Array]:
        return [_decoded(_codec(*vocabulary.value), column)]

    return _with_columns(df, ids, {name: "binary"}, fill)


def encode_and_decode(
    df: DataFrame, vocabulary, text: str = "text", ids: str = "token_ids", decoded: str = "decoded"
) -> DataFrame:
    """What ``decode`` gives after ``encode``, in one pass.

    Two passes in one stage keep two Python workers with a vocabulary each for every task.
    """

    def fill(texts: pa.Array) -> list[pa.Array]:
        codec = _codec(*vocabulary.value)
        encoded = _encoded(codec, texts)
        return [encoded, _decoded(codec, encoded)]

    return _with_columns(df, text, {ids: "array<int>", decoded: "binary"}, fill)
