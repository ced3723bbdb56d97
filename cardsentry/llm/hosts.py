"""Quality rules for documents, and for the hosts that they come from.

All of it runs on DataFrame functions.  Per-document counts come from array
functions over the words, so no word ever becomes a row or crosses a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.session import stored

#: ASCII white space: space, and tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it many times in ``body``.

    Inside a lambda a plain column expression is evaluated again for every
    element; a lambda's own argument is not.
    """
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds more than once.

    Every window becomes its 64-bit hash with its position.  After sorting,
    equal windows are neighbours.
    """

    def windows(words: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.struct(
                F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")
            ),
        )

    def positions(ordered: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(x["hash"] == F.get(ordered, i)["hash"], F.lit(False))

        repeated = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.transform(repeated, lambda x: x["at"])

    def covered(starts: Column) -> Column:
        # Each start adds the words up to the next start, three at most.
        return F.aggregate(
            F.transform(
                starts, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - x, F.lit(3)))
            ),
            F.lit(0).cast("long"),
            lambda total, x: total + x,
        )

    count = _let(
        F.sort_array(windows(words)), lambda ordered: _let(F.sort_array(positions(ordered)), covered)
    )
    return F.when(F.size(words) > 3, count).otherwise(0).cast("long")


def base_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """Word statistics and the per-document rules for every whole text.

    Returns ``doc_id``, the host column as ``host``, and

    * ``n_words``: runs of anything but ASCII white space; none in a NULL text;
    * ``word_chars``: characters in words;
    * ``n_symbols``: characters among ``# * $ % & | < >``;
    * ``n_dup_lines``: lines with a word that equal an earlier line;
    * ``n_repeat_words``: words in three-word windows that occur more than once;
    * ``base_failed``: fewer than 50 words, or over half of them repeated.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    facts = _let(
        split,
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"),
        ),
    )
    duplicates = _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))
    symbols = F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))
    return docs.select(
        "doc_id", F.col(host).alias("host"), facts.alias("facts"),
        symbols.cast("long").alias("n_symbols"), duplicates.alias("n_dup_lines"),
    ).select(
        "doc_id", "host", "facts.n_words", "facts.word_chars", "n_symbols", "n_dup_lines",
        "facts.n_repeat_words",
        F.expr("facts.n_words < 50 or 100 * facts.n_repeat_words > 50 * facts.n_words")
        .alias("base_failed"),
    )


def host_verdicts(rules: DataFrame, most_failing: float = 0.5) -> DataFrame:
    """Judge every host by its share of failing documents.

    A small host's share says little, so each share is drawn towards the shares
    of all hosts: a beta prior is fitted to them by their mean and variance, and
    ``failure_rate`` is the posterior mean.  A host whose rate exceeds
    ``most_failing`` is rejected.  Returns ``host``, ``n_docs``, ``n_failed``,
    ``failure_rate`` and ``host_rejected``; documents without a host are left out.
    """
    hosts = rules.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if("base_failed").alias("n_failed")
    )
    share = F.col("n_failed") / F.col("n_docs")
    moments = hosts.agg(F.avg(share).alias("mean"), F.var_pop(share).alias("variance"))
    # With equal shares (variance 0) the prior is held to the weight of 1,000 documents.
    spread = F.greatest(F.col("variance"), F.col("mean") * (1 - F.col("mean")) / 1001)
    weight = F.when(
        spread > 0, F.greatest(F.col("mean") * (1 - F.col("mean")) / spread - 1, F.lit(0.0))
    ).otherwise(F.lit(1000.0))
    prior = moments.select("mean", weight.alias("weight"))
    rate = (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    # The prior is one row.
    return hosts.join(F.broadcast(prior)).select(
        "host", "n_docs", "n_failed", rate.alias("failure_rate"),
        (rate > most_failing).alias("host_rejected"),
    )


def host_quality(docs: DataFrame, host: str = "source", most_failing: float = 0.5) -> DataFrame:
    """The rules of ``base_rules`` with each document's host verdict joined back.

    ``kept`` is false for a document that fails itself or comes from a rejected
    host.  A document without a host depends on its own text alone.  Repeated
    rows give repeated results, an empty table an empty one; other columns of
    ``docs`` are ignored.
    """
    rules = stored(base_rules(docs, host), "document-rules")
    verdicts = host_verdicts(rules, most_failing)
    return rules.join(verdicts, "host", "left").withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False))
    )
