"""Near-duplicate documents by SimHash fingerprints that meet at the words of a covering code.

Every 64-bit fingerprint is sent to all code words near it; two fingerprints
that differ in few bits always meet at one of them, and only fingerprints
that meet are compared.

The code holds the 64-bit words whose set bit positions (0 to 63) XOR to zero.
Flipping one bit turns any word into a code word, so the covering radius is 1.
Two fingerprints up to ``d`` bits apart have a midpoint within ``ceil(d / 2)``
bits of both, and the code word next to it is within ``1 + ceil(d / 2)`` bits
of both.  That radius is enough and needs far fewer copies than ``1 + d``: 33
for ``d = 2``.  It also bounds what can meet at one code word, at any scale, to
the distinct fingerprints within the radius (2,081 for ``d = 2``).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.common import lists, slices
from cardsentry.operators.components import connected_components
from cardsentry.session import stored

HASH_SEED = 42
COVERING_RADIUS = 1


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text, as an unsigned 64-bit number; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Every shingle votes once per occurrence; a text with fewer words than a
    shingle votes as a whole.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    votes, n = np.zeros(64, np.int64), 0
    while block := [
        xxhash.xxh64_intdigest(s, HASH_SEED) for s in itertools.islice(shingles, 65_536)
    ]:
        bits = np.unpackbits(np.array(block, "<u8").view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(0, dtype=np.int64)
        n += len(block)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint's 64 bits as a signed long, of every document."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                found = [fingerprint(x.as_py(), shingle_words) for x in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                    names=["doc_id", "fp"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of_batches, "doc_id long, fp long"
    )


def _flips(radius: int) -> list[tuple[int, int]]:
    """(XOR of the flipped positions, mask) of every flip of at most ``radius`` bits."""
    found = []
    for n in range(radius + 1):
        for bits in itertools.combinations(range(64), n):
            xor = mask = 0
            for b in bits:
                xor ^= b
                mask |= 1 << b
            found.append((xor, mask - (1 << 64) if mask >> 63 else mask))
    return found


def _spanning_links(max_distance: int):
    """Link the fingerprints at each code word into trees, comparing them there."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for rest in lists(batch.column(0)):
                while len(rest):
                    reached, rest = [rest[0]], rest[1:]
                    while reached and len(rest):
                        at = reached.pop()
                        near = np.bitwise_count((rest ^ at).view(np.uint64)) <= max_distance
                        new = rest[near]
                        a += [at] * len(new)
                        b += new.tolist()
                        reached += list(new)
                        rest = rest[~near]
            yield pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"]
            )

    return of_batches


def fingerprint_links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints up to ``max_distance`` bits apart.

    ``distinct`` holds every fingerprint once, in the long column ``fp``.  At each
    code word the links form trees over what is joined there, not all pairs.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4")
    spark = distinct.sparkSession
    radius = COVERING_RADIUS + (max_distance + 1) // 2
    flips = spark.createDataFrame(_flips(radius), "syndrome int, mask long")
    syndrome = F.lit(0)
    for k in range(6):
        positions = sum(1 << p for p in range(64) if p >> k & 1)
        signed = positions - (1 << 64) if positions >> 63 else positions
        parity = F.bit_count(F.col("fp").bitwiseAND(F.lit(signed))) % 2
        syndrome = syndrome + parity * (1 << k)
    # The flips are a fixed table: their number depends on the radius alone.
    at_words = distinct.withColumn("syndrome", syndrome.cast("int")).join(
        F.broadcast(flips), "syndrome"
    ).select(F.col("fp").bitwiseXOR(F.col("mask")).alias("word"), "fp")
    met = at_words.groupBy("word").agg(F.collect_list("fp").alias("members")).filter(
        F.size("members") > 1
    )
    return met.select("members").mapInArrow(_spanning_links(max_distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest ``doc_id`` of the group.

    Texts that are NULL, empty or without words have fingerprint zero and are
    linked like any other.  Repeated rows give repeated results.  A NULL
    ``doc_id`` never names a group that has another id.  An empty table gives an
    empty result.

    Copies share one fingerprint, so a group of a million copies takes part in
    the search as a single row.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    joined = connected_components(fingerprint_links(distinct.select("fp"), max_distance))
    labelled = distinct.join(joined, distinct["fp"] == joined["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    names = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(names, "component").select("fp", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
