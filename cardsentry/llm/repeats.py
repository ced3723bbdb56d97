"""Removal of passages that already occurred earlier in the corpus, byte by byte.

A byte goes if a string of 100 bytes that covers it also starts earlier: in a
document with a smaller ``doc_id``, or earlier in the same document.

Sorting all suffixes of a corpus would move every byte a hundred times.  So the
text is first cut into segments such that equal strings land in segments with
the same key, wherever they stand:

1. Every 100-byte window picks the 24-byte string in it whose hash is least.
   Consecutive windows with the same pick form a segment, keyed by that string.
2. Segments with the same key and content are repeats as a whole.
3. What remains are keys with different contents, mostly the edges of passages.
   Their texts are brought together by key.  A suffix array, built by two-stage
   sorting, puts equal windows next to each other, and common prefixes of
   neighbours tell them apart from the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.common import slices
from cardsentry.llm.suffixes import agrees_with_previous, suffix_array
from cardsentry.operators.relational import global_rank
from cardsentry.session import stored

LENGTH = 100
KEY_BYTES = 24
#: Windows of a long text that are cut into segments at once.
PIECE = 1 << 20
#: Bytes of segments that one suffix array covers, if their keys end there.
BLOCK = 2 << 20
#: A key with more contents than this is taken apart into single windows.
MANY = 10_000
BASE = 0x5851F42D4C957F2D
SEGMENT = "key long, content long, place long, start long, windows long, known boolean"


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte; the powers of the hash's base and of its inverse."""
    n, one = PIECE + LENGTH + 1, np.ones(1, np.uint64)
    inverse = pow(BASE, -1, 1 << 64)
    powers = [
        np.cumprod(np.concatenate([one, np.full(n, b, np.uint64)])) for b in (BASE, inverse)
    ]
    bytes_ = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
    return bytes_, *powers


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _segments(text: np.ndarray) -> list[np.ndarray]:
    """Key, content hash, start and number of windows of each segment of up to ``PIECE`` windows."""
    by_byte, powers, inverses = _tables()
    n = len(text)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(by_byte[text] * powers[:n], out=sums[1:])

    def hashes(start, end):
        return _mixed((sums[end] - sums[start]) * inverses[start])

    grams = np.arange(n - KEY_BYTES + 1)
    keys = hashes(grams, grams + KEY_BYTES)
    # The place in the lowest bits makes the leftmost of equal strings the least.
    least = (keys >> np.uint64(21) << np.uint64(21)) | grams.astype(np.uint64)
    width, spanned = LENGTH - KEY_BYTES + 1, 1
    while spanned < width:
        step = min(spanned, width - spanned)
        least = np.minimum(least[:-step], least[step:])
        spanned += step
    picks = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], picks[1:] != picks[:-1]]))
    windows = np.diff(np.append(starts, len(picks)))
    content = hashes(starts, starts + windows + LENGTH - 1) ^ windows.astype(np.uint64)
    return [keys[picks[starts]].view(np.int64), content.view(np.int64), starts, windows]


def _first_of_each(columns: list[np.ndarray], order: tuple[int, ...], same: tuple[int, ...]):
    """Sort columns by those in ``order``; tell which rows begin a new value of those in ``same``."""
    by = np.lexsort([columns[k] for k in reversed(order)])
    columns = [c[by] for c in columns]
    new = np.ones(len(by), bool)
    new[1:] = np.any([columns[k][1:] != columns[k][:-1] for k in same], axis=0)
    return columns, new


def _runs(place: np.ndarray, start: np.ndarray, windows: np.ndarray) -> list[np.ndarray]:
    """Join repeated windows that follow each other in a document."""
    if not len(place):
        return [place, start, windows]
    by = np.lexsort((start, place))
    place, start, windows = place[by], start[by], windows[by]
    new = np.ones(len(by), bool)
    new[1:] = (place[1:] != place[:-1]) | (start[1:] != (start + windows)[:-1])
    return [place[new], start[new], np.add.reduceat(windows, np.flatnonzero(new))]


def _table(schema: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c) for c in columns], names=[c.split()[0] for c in schema.split(", ")]
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All segments of the texts; repeats among the texts at hand are already known as such.

    That leaves a passage that all documents share one row for each few megabytes.
    Known repeats need no key; they get one that spreads them evenly.
    """
    for batch in batches:
        for part in slices(batch, 1):
            found: list[list[np.ndarray]] = []
            for place, cell in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                text = np.frombuffer(cell.as_buffer() or b"", np.uint8) if cell.is_valid else ()
                for at in range(0, len(text) - LENGTH + 1, PIECE):
                    key, content, start, windows = _segments(text[at : at + PIECE + LENGTH - 1])
                    found.append([key, content, np.full(len(key), place), start + at, windows])
            if not found:
                continue
            columns = [np.concatenate(c) for c in zip(*found, strict=True)]
            columns, new = _first_of_each(columns, (0, 1, 2, 3), (0, 1))
            yield _table(SEGMENT, *(c[new] for c in columns), np.zeros(new.sum(), bool))
            place, start, windows = _runs(*(c[~new] for c in columns[2:]))
            spread = _mixed((place * 1_000_003 + start).astype(np.uint64)).view(np.int64)
            yield _table(SEGMENT, spread, spread, place, start, windows, np.ones(len(place), bool))


CONTENT = "key long, place long, start long, windows long, bytes binary"


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments asked for; those of crowded keys window by window."""
    for batch in batches:
        for part in slices(batch, 1):
            rows = []
            for place, text, wanted in zip(*(c.to_pylist() for c in part.columns), strict=True):
                for s in wanted:
                    start, windows = s["start"], s["windows"]
                    if s["crowded"]:
                        view = np.frombuffer(text[start : start + windows + LENGTH - 1], np.uint8)
                        by_byte, powers, _ = _tables()
                        each = np.lib.stride_tricks.sliding_window_view(by_byte[view], LENGTH)
                        keys = _mixed((each * powers[:LENGTH]).sum(1, dtype=np.uint64)).view(np.int64)
                        rows += [
                            (k, place, start + i, 1, text[start + i : start + i + LENGTH])
                            for i, k in enumerate(keys.tolist())
                        ]
                    else:
                        rows.append((s["key"], place, start, windows, text[start : start + windows + LENGTH - 1]))
            if rows:
                yield _table(CONTENT, *map(list, zip(*rows, strict=True)))


SPAN = "place long, start long, windows long"


def repeated_windows(
    texts: list[bytes], place: np.ndarray, start: np.ndarray, windows: np.ndarray
) -> list[np.ndarray]:
    """Find, with one suffix array, the windows of some segments that occur earlier in them.

    Of equal windows the one with the least (place, start) is the first.  Returns
    place, start and length of the runs of all others.
    """
    joined = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    order = suffix_array(joined, LENGTH)
    owner = np.searchsorted(ends, order, side="right")
    offset = order - (ends - [len(t) for t in texts])[owner]
    whole = offset < windows[owner]  # others reach into the next segment
    order, owner, offset = order[whole], owner[whole], offset[whole]
    group = np.cumsum(~agrees_with_previous(joined, order, LENGTH))
    columns, new = _first_of_each([group, place[owner], start[owner] + offset], (0, 1, 2), (0,))
    # A window that two segments share counts once.
    columns = [c[~new] for c in columns]
    return _runs(columns[1], columns[2], np.ones(len(columns[1]), np.int64))


def _sorted_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run ``repeated_windows`` over rows in the order of their keys, many keys at a time."""
    held: list[pa.RecordBatch] = []
    size = 0

    def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts)
        numbers = [rows.column(k).to_numpy() for k in (1, 2, 3)]
        return _table(SPAN, *repeated_windows(rows.column(4).to_pylist(), *numbers))

    for batch in batches:
        keys = batch.column(0).to_numpy()
        sizes = batch.column(3).to_numpy() + LENGTH - 1
        begin = 0
        last = held[-1].column(0)[-1].as_py() if held else None
        for at in np.flatnonzero(np.concatenate([[len(keys) > 0 and keys[0] != last], keys[1:] != keys[:-1]])):
            size += int(sizes[begin:at].sum())
            held += [batch.slice(begin, at - begin)] if at > begin else []
            begin = at
            if size >= BLOCK:
                yield block(held)
                held, size = [], 0
        size += int(sizes[begin:].sum())
        held += [batch.slice(begin)] if begin < len(keys) else []
    if held:
        yield block(held)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Windows of ``place``, ``bytes`` rows that occur earlier: ``place``, ``start``, ``windows``."""
    segments = texts.mapInArrow(_cut, SEGMENT)
    same_key = Window.partitionBy("key")
    in_order = same_key.orderBy("content", "place", "start")
    judged = segments.select(
        "*",
        F.lag("content").over(in_order).eqNullSafe(F.col("content")).alias("repeated"),
        (F.min("content").over(same_key) != F.max("content").over(same_key)).alias("mixed"),
        F.count(F.lit(1)).over(same_key).alias("contents"),
    ).where("known or repeated or mixed")
    judged = stored(
        judged.select(
            "key", "place", "start", "windows", (F.col("known") | F.col("repeated")).alias("repeated"),
            (F.col("contents") > MANY).alias("crowded"),
        ),
        "segments",
    )
    open_ones = judged.where("not repeated").groupBy("place").agg(
        F.collect_list(F.struct("key", "start", "windows", "crowded")).alias("wanted")
    )
    contents = texts.join(open_ones.hint("shuffle_hash"), "place").select("place", "bytes", "wanted")
    found = (
        contents.mapInArrow(_contents, CONTENT).repartition("key").sortWithinPartitions("key")
        .mapInArrow(_sorted_blocks, SPAN)
    )
    return judged.where("repeated").select("place", "start", "windows").unionByName(found)


#: Columns that join the given ones for a while, under names that those won't have.
PLACE, BYTES, SPANS = "__place", "__bytes", "__spans"
#: No number is left after this one for a document without an id.
LAST_ID = (1 << 63) - 1


def _placed(docs: DataFrame) -> DataFrame:
    """Give each document a number of its own in the order of ``doc_id``, NULL last, then of ``text``."""
    most, last = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n"), F.max("doc_id")).first()
    if (most or 1) > 1 or last == LAST_ID:
        return global_rank(docs, [F.col("doc_id").asc_nulls_last(), F.col("text").asc()], PLACE)
    return docs.withColumn(PLACE, F.coalesce(F.col("doc_id").cast("long"), F.lit((last or 0) + 1)))


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Append ``kept``, the bytes left of each whole text, and ``removed``, the spans taken out.

    With ``whole_characters``, ``kept`` is text: a character that a span cuts in two goes whole.

    ``removed`` is an array of (start, end) byte positions, in order and apart.  Nothing
    is taken from texts under 100 bytes; a NULL text counts as empty.  Documents with a
    NULL ``doc_id`` come last.  Rows that share a ``doc_id`` are separate documents,
    in the order of their texts.  All other columns stay.
    """
    placed = _placed(docs.drop("kept", "removed"))
    raw = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    spans = repeated_spans(placed.select(F.col(PLACE).alias("place"), raw.alias("bytes"))).groupBy(F.col("place").alias(PLACE)).agg(
        F.collect_list(F.struct("start", "windows")).alias(SPANS)
    )
    rows = placed.join(spans.hint("shuffle_hash"), PLACE, "left").withColumn(BYTES, raw)
    names = [*docs.drop("kept", "removed").columns, "kept", "removed"]
    at = rows.columns.index(BYTES)
    spans_at = rows.columns.index(SPANS)
    kept_columns = [rows.columns.index(c) for c in names[:-2]]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part in slices(batch, at):
                kept, removed = [], []
                for text, found in zip(part.column(at), part.column(spans_at), strict=True):
                    text, gone, left, end = text.as_py(), [], [], 0
                    for s in sorted(found.as_py() or (), key=lambda s: s["start"]):
                        start, stop = s["start"], s["start"] + s["windows"] + LENGTH - 1
                        if gone and start <= gone[-1]["end"]:
                            gone[-1]["end"] = max(stop, gone[-1]["end"])
                        else:
                            gone.append({"start": start, "end": stop})
                    for s in gone:
                        left.append(text[end : s["start"]])
                        end = s["end"]
                    left.append(text[end:])
                    if whole_characters:
                        kept.append("".join(piece.decode(errors="ignore") for piece in left))
                    else:
                        kept.append(b"".join(left))
                    removed.append(gone)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(k) for k in kept_columns), pa.array(kept, pa.string() if whole_characters else pa.binary()),
                     pa.array(removed, span_type)],
                    names=names,
                )

    types = ", ".join(f"`{c}` {t}" for c, t in docs.drop("kept", "removed").dtypes)
    kind = "string" if whole_characters else "binary"
    return rows.mapInArrow(cut, f"{types}, kept {kind}, removed array<struct<start: long, end: long>>")
