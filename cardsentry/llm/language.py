"""Language identification by averaged subword embeddings and a linear softmax.

A text is described by the letter sequences of two to four characters in its
words, word ends included, each hashed to a row of an embedding table.  The
mean of the rows goes through a linear layer to one score for each language.
Both are trained together by stochastic gradient descent.  For prediction the
two are multiplied out: every subword then adds one number per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.common import slices

BUCKETS = 1 << 16
SUBWORD_LENGTHS = (2, 3, 4)
UNKNOWN = "und"
#: Characters hashed at once; longer texts are cut between words.
PIECE_CHARS = 500_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case form if it is a letter, else 0."""
    return np.array(
        [ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint32
    )


def _subwords(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and bucket of all subwords of each length; 0 separates words."""
    inside = letters != 0
    for n in SUBWORD_LENGTHS:
        count = len(letters) - n + 1
        if count <= 0:
            return
        whole = inside[:count] | inside[n - 1 : n - 1 + count]
        code = np.full(count, n, np.uint32)
        for k in range(n):
            code = (code ^ letters[k : k + count]) * np.uint32(0x01000193)
            if 0 < k < n - 1:
                whole = whole & inside[k : k + count]
        code ^= code >> np.uint32(15)
        at = np.flatnonzero(whole)
        yield at, (code[at] * np.uint32(0x85EBCA6B)) >> np.uint32(16)


def _cut_between_words(text: str) -> Iterator[str]:
    """Parts of about ``PIECE_CHARS``; all but the first begin with a character that is no letter."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        end = start + PIECE_CHARS
        while end < len(text) and text[end].isalpha():
            end += 1
        yield text[start:end]
        start = end
    if start < len(text) or not text:
        yield text[start:]


def _pieces(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Runs of whole texts or parts of long ones, with the numbers of the texts."""
    owners, run, size = [], [], 0
    for i, text in enumerate(texts):
        for part in _cut_between_words(text):
            if run and size + len(part) > PIECE_CHARS:
                yield owners, run
                owners, run, size = [], [], 0
            owners.append(i)
            run.append(part)
            size += len(part)
    if run:
        yield owners, run


def subword_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's subwords, and their counts."""
    total = np.zeros(BUCKETS, np.int64)
    for _, run in _pieces([text]):
        for _, buckets in _subwords(_codes(run)[0]):
            total += np.bincount(buckets, minlength=BUCKETS)
    at = np.flatnonzero(total)
    return at, total[at]


def _codes(run: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of several texts, each after a separator, and where each begins."""
    raw = np.frombuffer(("\0" + "\0".join(run) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0] + [len(t) + 1 for t in run[:-1]])
    return _letters()[raw], starts


@dataclass(frozen=True)
class LanguageModel:
    """Scores per subword, and the calibration of their softmax."""

    languages: tuple[str, ...]
    subword_scores: np.ndarray
    bias: np.ndarray
    temperature: float
    least_confidence: float

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the best language's number, its probability, and the subwords found."""
        table = np.hstack([self.subword_scores, np.ones((BUCKETS, 1), np.float32)])
        total = np.zeros((len(texts), table.shape[1]))
        for owners, run in _pieces(texts):
            letters, starts = _codes(run)
            for at, buckets in _subwords(letters):
                edges = np.searchsorted(at, starts)
                some = np.diff(np.append(edges, len(at))) > 0
                if some.any():
                    total[np.array(owners)[some]] += np.add.reduceat(
                        table[buckets], edges[some], axis=0
                    )
        mean = total[:, :-1] / np.maximum(total[:, -1:], 1)
        p = _softmax((mean + self.bias) / self.temperature)
        return p.argmax(1), p.max(1), total[:, -1]


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(
    rows: list[tuple[str, np.ndarray, np.ndarray]],
    dimensions: int = 8,
    epochs: int = 5,
    rate: float = 2.0,
    seed: int = 7,
) -> LanguageModel:
    """Train on (language, buckets, counts) rows, in a given order.

    Every fifth row stays out of the training and calibrates: the temperature
    is the one that makes these rows most likely, and a text is rejected if its
    confidence is lower than that of nearly all (99.9 %) rows rightly
    identified, or than one half if they are surer than that.
    """
    languages = tuple(sorted({lang for lang, _, _ in rows}))
    rng = np.random.default_rng(seed)
    embedding = rng.uniform(-1, 1, (BUCKETS, dimensions)) / dimensions
    layer, bias = np.zeros((dimensions, len(languages))), np.zeros(len(languages))
    seen = np.zeros(BUCKETS, bool)
    data = [(languages.index(lang), b, (c / c.sum())[:, None]) for lang, b, c in rows if len(b)]
    checks = data[::5] if len(data) >= 50 else data
    training = [x for i, x in enumerate(data) if i % 5] if len(data) >= 50 else data
    for _, buckets, _ in training:
        seen[buckets] = True
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(training)):
            label, buckets, weights = training[i]
            mean = (embedding[buckets] * weights).sum(0)
            error = _softmax(mean @ layer + bias)
            error[label] -= 1
            embedding[buckets] -= step * weights * (layer @ error) * 20
            layer -= step * np.outer(mean, error)
            bias -= 0.01 * step * error
    embedding[~seen] = 0  # a subword never met says nothing
    scores = embedding @ layer
    logits = np.array([(scores[b] * w).sum(0) + bias for _, b, w in checks]).reshape(-1, len(languages))
    labels = np.array([label for label, _, _ in checks], int)
    by_row = np.arange(len(labels))
    temperature = min(
        (2.0**k for k in range(-4, 5)),
        key=lambda t: -np.log(_softmax(logits / t)[by_row, labels] + 1e-12).sum(),
    )
    p = _softmax(logits / temperature)
    right = p[by_row, labels][p.argmax(1) == labels] if len(labels) else np.empty(0)
    least = min(0.5, float(np.quantile(right, 0.001))) if len(right) else 0.0
    return LanguageModel(languages, scores.astype(np.float32), bias, temperature, least)


def train(docs: DataFrame, may_learn: Column, sample_rows: int = 2_000) -> LanguageModel | None:
    """Train on a sample of the labelled documents that ``may_learn`` allows.

    The sample holds about ``sample_rows`` documents, as many of each language as
    far as there are, chosen by a hash of ``doc_id``; their texts count whole.
    Only their subword counts reach the driver.  Returns None without any
    labelled text.
    """
    labelled = docs.where(may_learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.lit(0.0)
    for lang, n in sizes.items():
        wanted = sample_rows / len(sizes) / n
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, wanted))).otherwise(share)
    order = F.xxhash64(F.col("doc_id"), F.lit("sample"))
    chosen = labelled.where(F.pmod(order, F.lit(1_000_000)) < share * 1_000_000)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                found = [subword_counts(x.as_py()) for x in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), part.column(1),
                        pa.array([a.astype(np.int32) for a, _ in found], pa.list_(pa.int32())),
                        pa.array([c.astype(np.int32) for _, c in found], pa.list_(pa.int32())),
                    ],
                    names=["place", "lang", "buckets", "counts"],
                )

    rows = chosen.select(order.alias("place"), "lang", "text").mapInArrow(
        counts, "place long, lang string, buckets array<int>, counts array<int>"
    ).toArrow().sort_by("place")
    table = zip(*(rows.column(c) for c in ("lang", "buckets", "counts")), strict=True)
    return fit([(a.as_py(), b.values.to_numpy(), c.values.to_numpy()) for a, b, c in table])


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Append ``lang_pred``, ``score`` (0 to 1) and ``lang_rejected`` to every document.

    Only the whole text decides.  A text that is NULL or has no letter is
    ``und`` with score 0 and rejected; so is every text if there is no model.
    Other texts get the likeliest language, and are rejected if the calibrated
    probability is below the model's least confidence.  All other columns stay.
    """
    added = "lang_pred string, score double, lang_rejected boolean"
    rest = docs.drop("lang_pred", "score", "lang_rejected")
    names_out = [*rest.columns, "lang_pred", "score", "lang_rejected"]
    at = rest.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch, at):
                texts = [x.as_py() or "" for x in part.column(at)]
                if model:
                    best, score, found = model.predict(texts)
                    known = found > 0
                    names = np.where(known, np.array(model.languages, object)[best], UNKNOWN)
                    score = np.where(known, score, 0.0)
                    rejected = ~known | (score < model.least_confidence)
                else:
                    names, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
                    rejected = np.ones(len(texts), bool)
                made = [pa.array(names, pa.string()), pa.array(score), pa.array(rejected)]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], names=names_out)

    kept = ", ".join(f"`{c}` {t}" for c, t in rest.dtypes)
    return rest.mapInArrow(of_batches, f"{kept}, {added}")
