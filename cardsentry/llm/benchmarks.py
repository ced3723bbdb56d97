"""Finds benchmark passages in training documents, also edited or paraphrased ones.

Pairs of adjacent words are the seeds.  An alignment that scores well keeps some of
a passage's pairs, however its edits are spread.  Wherever a document holds that
many close together, it is aligned with the passage by the Smith-Waterman method,
which tolerates changed, missing and added words.

The benchmark is the stated query set: it goes to the documents in blocks of
bounded size, one pass over the documents for each, so documents never move.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.common import slices

SEED_WORDS = 2
#: Items with fewer words match nothing.
LEAST_WORDS = 3
#: Words of a benchmark item that are aligned as one passage; longer items have several.
PASSAGE_WORDS = 120
#: UTF-8 bytes of benchmark text in a block.
BLOCK_BYTES = 16 << 20
MATCH, MISMATCH, GAP = 2, -1, -1
WORDS = re.compile(r"\w+").findall


def alignment_score(a: np.ndarray, b: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman over word numbers: the best score over that of a full match of ``a``.

    Also returns the first and last position in ``b`` of a best local alignment's
    window, the first one being at most as early as the alignment begins.
    """
    pair = np.where(a[:, None] == b[None, :], MATCH, MISMATCH)
    steps = np.arange(len(b) + 1) * -GAP
    row, best, end = np.zeros(len(b) + 1, np.int64), 0, 0
    for scores in pair:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + scores)
        # A gap in ``a`` costs one step each: a running maximum does them all.
        row = np.maximum.accumulate(new + steps) - steps
        if (top := int(row.argmax())) and row[top] > best:
            best, end = int(row[top]), top
    return best / (MATCH * len(a)), max(0, end - len(a)), end - 1


class _Block:
    """The passages of some benchmark items, and their word sequences as numbers."""

    def __init__(self, items: list[tuple[object, str]]):
        self.words: dict[str, int] = {}
        self.passages: list[tuple[object, np.ndarray]] = []
        for item_id, text in items:
            words = [self.words.setdefault(w, len(self.words) + 1) for w in WORDS((text or "").lower())]
            parts = max(1, round(len(words) / PASSAGE_WORDS))
            for part in np.array_split(np.array(words, np.int64), parts):
                if len(part) >= LEAST_WORDS:
                    self.passages.append((item_id, part))
        grams = [np.unique(self.grams(words)) for _, words in self.passages]
        numbers = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        joined = np.concatenate(grams) if grams else np.empty(0, np.int64)
        #: The passages of seed k are ``users[first_user[k] : first_user[k + 1]]``.
        self.users = numbers[np.argsort(joined, kind="stable")]
        self.seeds, uses = np.unique(joined, return_counts=True)
        self.first_user = np.concatenate([[0], np.cumsum(uses)])
        self.lengths = np.array([len(words) for _, words in self.passages], np.int64)

    def grams(self, words: np.ndarray) -> np.ndarray:
        """A number for the word sequence at each position; -1 if a word is in no item."""
        n, base = len(words) - SEED_WORDS + 1, len(self.words) + 1
        if n <= 0:
            return np.empty(0, np.int64)
        code, known = np.zeros(n, np.int64), np.ones(n, bool)
        for k in range(SEED_WORDS):
            code = code * base + words[k : k + n]
            known &= words[k : k + n] > 0
        return np.where(known, code, -1)

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A text's word numbers (0: in no item), and where it has a pair of which passage."""
        found = WORDS((text or "").lower())
        words = np.fromiter(map(self.words.get, found, repeat(0)), np.int64, len(found))
        grams = self.grams(words)
        at = np.flatnonzero(grams >= 0)
        if not len(at) or not len(self.seeds):
            return words, at[:0], at[:0]
        seed = np.minimum(np.searchsorted(self.seeds, grams[at]), len(self.seeds) - 1)
        shared = self.seeds[seed] == grams[at]
        at, seed = at[shared], seed[shared]
        first, uses = self.first_user[seed], self.first_user[seed + 1] - self.first_user[seed]
        within = np.arange(uses.sum()) - np.repeat(np.cumsum(uses) - uses, uses)
        return words, np.repeat(at, uses), self.users[np.repeat(first, uses) + within]


def _least_pairs(lengths: np.ndarray, least_score: float) -> np.ndarray:
    """How many of their pairs passages of these lengths keep at least at that score.

    m matched words in r unbroken runs keep m - r pairs and score at most 2m - (r - 1), as
    every break costs one.  So m - r >= 2 * least_score * length - 1 - m, and m <= length.
    """
    return np.maximum(1, np.ceil((MATCH * least_score - 1) * lengths - 1 - 1e-9)).astype(np.int64)


def _matches(block: _Block, text: str | None, least_score: float) -> dict[int, tuple[float, int, int]]:
    """The passages found in a text: number, and the best alignment's score, first and last word."""
    words, places, numbers = block.read(text)
    found: dict[int, tuple[float, int, int]] = {}
    hits = np.bincount(numbers, minlength=len(block.passages))
    least = _least_pairs(block.lengths, least_score)
    for number in np.flatnonzero(hits >= least).tolist():
        passage = block.passages[number][1]
        at, pairs = places[numbers == number], int(least[number])
        # All matched, the passage can afford this many words more in the document.
        span = len(passage) + int(MATCH * (1 - least_score) * len(passage) + 1e-9)
        begins, ends = at[: len(at) - pairs + 1], at[pairs - 1 :]
        close = ends - begins < span
        begins, ends = np.maximum(0, ends[close] - span), begins[close] + span + SEED_WORDS
        if not len(begins):
            continue
        # Stretches that overlap are aligned as one.
        new = np.flatnonzero(np.concatenate([[True], begins[1:] > ends[:-1]]))
        for first, last in zip(begins[new].tolist(), ends[np.append(new[1:], len(ends)) - 1].tolist(), strict=True):
            near = words[first:last]
            if _most(passage, near) < MATCH * least_score * len(passage):
                continue
            score, start, end = alignment_score(passage, near)
            if score >= max(least_score, found.get(number, (0,))[0]):
                found[number] = (score, first + start, first + end)
    return found


def _most(passage: np.ndarray, near: np.ndarray) -> int:
    """What an alignment can score at most: words that the passage lacks cost one each."""
    sums = np.concatenate([[0], np.cumsum(np.where(np.isin(near, passage), MATCH, MISMATCH))])
    return int((sums - np.minimum.accumulate(sums)).max())


def _blocks(benchmark: DataFrame) -> Iterator[_Block]:
    """The benchmark in blocks of at most about ``BLOCK_BYTES``, by a hash of the item."""
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        yield _Block(sorted((tuple(r) for r in rows), key=lambda r: (r[0] is None, r[0] or 0, r[1])))


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.6) -> DataFrame:
    """The benchmark items that documents contain, in full or in edited form.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``.  Returns one row for
    each document and item: ``doc_id``, ``item_id``, ``score`` (the alignment's share of a
    full match, 1 for an exact copy), ``first_word`` and ``last_word`` (where it is in
    the document).  Case and punctuation don't count.  From a ``least_score`` of 0.6 on,
    every passage of more than five words that scores as much is found; shorter ones
    need two adjacent words in common.

    NULL and empty texts match nothing, nor do items of fewer than three words.
    Repeated documents or items give one row for each pair of identifiers.
    """
    texts = docs.select("doc_id", "text")
    schema = "doc_id long, item_id long, score double, first_word long, last_word long"
    context = docs.sparkSession.sparkContext
    results = []
    for made in _blocks(benchmark):
        shared = context.broadcast(made)

        def align(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, 1):
                    rows = [
                        (doc_id, shared.value.passages[number][0], *match)
                        for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True)
                        for number, match in _matches(shared.value, text.as_py(), least_score).items()
                    ]
                    columns = zip(*rows, strict=True) if rows else [()] * 5
                    types = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                        names=["doc_id", "item_id", "score", "first_word", "last_word"],
                    )

        results.append(texts.mapInArrow(align, schema))
    best = F.max(F.struct("score", "first_word", "last_word")).alias("best")
    return reduce(DataFrame.unionByName, results).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.*"
    )
