"""Finds licence notices in documents with a trained paragraph classifier.

A softmax regression over words and word sequences tells the licence families
apart.  It is trained on the notices below, whole and in altered forms, against
ordinary paragraphs.  What it finds is then compared with the family's notices.

Documents are scanned with DataFrame functions only.  Every paragraph with a word
of a notice, other than words like "the", is scored; the weights tell notices from
ordinary text that uses the same words.
"""

from __future__ import annotations

import json
import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Notices of each licence family, as they stand in documents.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License.",
    ],
    "agpl": [
        "This program is licensed under the GNU Affero General Public License.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "cc-by": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution License."],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "Licensed under a Creative Commons Attribution-ShareAlike License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial License.",
    ],
    "cc0": ["Dedicated to the public domain under CC0 1.0."],
    "proprietary": ["All rights reserved.", "Copyright, all rights reserved."],
}
#: Words of notices that say nothing by themselves.
FUNCTION_WORDS = frozenset(
    "a all an and any are as be by can except for in is it may not of or that the this to under "
    "with without you".split()
)
UNKNOWN = "unknown"
WORD = r"[a-z0-9]+"
LONGEST = 3


def _grams(words: list[str]) -> list[str]:
    return [" ".join(words[i : i + n]) for n in range(1, LONGEST + 1) for i in range(len(words) - n + 1)]


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def ordinary_paragraphs(docs: DataFrame, rows: int = 500) -> list[str]:
    """All paragraphs of up to ``rows`` documents, chosen by a hash, to learn ordinary words from."""
    placed = docs.where(F.col("text").isNotNull()).withColumn("place", F.xxhash64("doc_id"))
    # The last place is found first, so that only chosen texts travel.
    last = placed.select("place").orderBy("place").limit(rows).agg(F.max("place")).first()[0]
    chosen = placed.where(F.col("place") <= last).select("place", "text").orderBy("place", "text").limit(rows)
    return [p for r in chosen.collect() for p in r["text"].split("\n") if p.strip()]


class LicenceModel:
    """Weights of word sequences for each family; ``unknown`` is the last class."""

    def __init__(self, ordinary: list[str], seed: int = 3, accepted_ordinary: float = 0.001):
        own = {w for notices in NOTICES.values() for x in notices for w in _words(x)}
        self.telling = sorted(w for w in own - FUNCTION_WORDS if len(w) > 1)
        telling = set(self.telling)
        self.grams = sorted({
            g for notices in NOTICES.values() for x in notices for g in _grams(_words(x))
            if not telling.isdisjoint(g.split())
        })
        number = {g: i for i, g in enumerate(self.grams)}
        # Notices and their headings may stand in the sample too, so a paragraph with two
        # telling words in the order of a notice is no example of ordinary text.
        phrases = {g for g in self.grams if " " in g and len(telling.intersection(g.split())) > 1}
        plain = [p for p in map(_words, ordinary) if p and phrases.isdisjoint(_grams(p))]
        self.classes = [*NOTICES, UNKNOWN]
        rng, samples = np.random.default_rng(seed), []
        for label, notices in enumerate(NOTICES.values()):
            for notice in notices:
                words = _words(notice)
                samples.append((words, label))
                for _ in range(30):  # altered forms: some words missing, others around it
                    kept = [w for w in words if rng.random() > 0.1]
                    around = plain[rng.integers(len(plain))][:8] if plain else []
                    samples.append(([*around, *kept] if rng.random() < 0.5 else [*kept, *around], label))
        # Text that only mentions telling words is of no family.
        for _ in range(600):
            samples.append((list(rng.choice(self.telling, rng.integers(0, 3))), len(NOTICES)))
        mentions = [p for p in plain if not telling.isdisjoint(p)]
        samples += [(mentions[i], len(NOTICES)) for i in rng.permutation(len(mentions))[:600]]
        x = np.zeros((len(samples), len(self.grams) + 1), np.float32)
        x[:, -1] = 1
        for row, (words, _) in enumerate(samples):
            x[row, [number[g] for g in set(_grams(words)) if g in number]] = 1
        y = np.eye(len(self.classes), dtype=np.float32)[[label for _, label in samples]]
        train = np.arange(len(x)) % 5 > 0
        weights = np.zeros((x.shape[1], len(self.classes)), np.float32)
        for _ in range(300):
            p = self._softmax(x[train] @ weights)
            weights -= 0.5 * (x[train].T @ (p - y[train]) / train.sum() + 1e-4 * weights)
        self.weights = weights
        # The bar that all but a thousandth of the held-out text of no family stays under.
        p = self._softmax(x[~train] @ weights)
        other = p[y[~train][:, -1] == 1][:, :-1].max(1)
        self.least_probability = float(max(0.5, np.quantile(other, 1 - accepted_ordinary)))

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        e = np.exp(scores - scores.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)


def _constant_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table that is part of the plan."""
    value = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(value))


def _word_sequences(text: Column) -> Column:
    """All sequences of one to ``LONGEST`` words in a text, each once."""
    words = F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")
    # Looking ahead from the start of every word takes time in proportion to the text.
    found = (
        F.regexp_extract_all(words, F.lit(rf"(?<![a-z0-9])(?=([a-z0-9]++(?: [a-z0-9]++){{{n}}}))"), F.lit(1))
        for n in range(LONGEST)
    )
    return F.array_distinct(F.concat(*found))


def _candidates(docs: DataFrame, telling: str) -> DataFrame:
    """Lines with a telling word, and paragraphs of several lines, joined into one.

    A line without letters and digits ends a paragraph, also in comments of source code.
    ``block`` is the same for a paragraph and its lines; ``whole`` is true for the paragraph.
    """
    numbered = F.array_join(
        F.transform(F.split("text", "\n"), lambda x, i: F.concat(i.cast("string"), F.lit("\t"), x)), "\n"
    )
    # With its number on each line, a text can be split without losing count.
    wordless = r"(?:^|\n)\d+\t[^\p{L}\p{N}\n]*+(?=\n|\z)"
    blocks = (
        docs.where(F.lower("text").rlike(telling))
        .select("doc_id", F.explode(F.split(numbered, wordless)).alias("lines"))
        .where(F.lower("lines").rlike(telling))
        .select("doc_id", F.xxhash64("lines").alias("block"), F.ltrim("lines", F.lit("\n")).alias("lines"))
    )
    number = F.substring_index("part", "\t", 1).cast("int").alias("paragraph")
    notice = F.regexp_replace("part", r"(^|\n)\d+\t", "$1").alias("notice")
    lines = F.split("lines", "\n")
    whole = F.when(F.col("lines").contains("\n"), F.array("lines")).otherwise(F.array().cast("array<string>"))
    return (
        blocks.select("doc_id", "block", F.explode(F.concat(lines, whole)).alias("part"))
        .where(F.lower("part").rlike(telling))
        .select("doc_id", "block", number, F.col("part").contains("\n").alias("whole"), notice).distinct()
    )


def licence_notices(docs: DataFrame, model: LicenceModel, least_similarity: float = 0.7) -> DataFrame:
    """The licence notices of every whole text, one row for each line or paragraph that is one.

    Returns ``doc_id``, ``paragraph`` (the number of its first line, from 0), ``licence`` (the
    family), ``probability``, ``similarity`` (the share of the words and word sequences of the
    most similar notice of that family that the paragraph has), ``confirmed`` (whether that
    is at least ``least_similarity``) and ``notice``, the text itself.  A notice that is
    wrapped over several lines is reported as its paragraph, one within a line as that line.

    Paragraphs whose probability is under the model's bar are of no known family and left
    out, as are NULL and empty texts.  Repeated rows count once.
    """
    spark = docs.sparkSession
    classes = len(model.classes)
    weights = _constant_table(
        spark,
        [{"gram": g, "w": [round(float(x), 5) for x in row]}
         for g, row in zip(model.grams, model.weights, strict=False)],
        "gram: string, w: array<double>",
    )
    notices = _constant_table(
        spark,
        [{"licence": name, "grams_of": sorted(set(_grams(_words(x))))} for name, xs in NOTICES.items() for x in xs],
        "licence: string, grams_of: array<string>",
    )
    telling = r"\b(" + "|".join(model.telling) + r")\b"
    key = ["doc_id", "block", "paragraph", "whole", "notice"]
    paragraphs = _candidates(docs, telling)
    # Both tables are part of the model, which has a fixed size.
    sums = (
        paragraphs.select(*key, F.explode(_word_sequences(F.col("notice"))).alias("gram"))
        .join(F.broadcast(weights), "gram").groupBy(*key)
        .agg(*(F.sum(F.col("w")[k]).alias(f"s{k}") for k in range(classes)))
    )
    scores = F.array(*(F.exp(F.col(f"s{k}") + float(model.weights[-1, k])) for k in range(classes)))
    best = sums.select(*key, scores.alias("e")).select(
        *key, (F.array_max("e") / F.aggregate("e", F.lit(0.0), lambda a, x: a + x)).alias("probability"),
        F.element_at(F.lit(model.classes), F.array_position("e", F.array_max("e")).cast("int")).alias("licence"),
    ).where((F.col("licence") != UNKNOWN) & (F.col("probability") >= model.least_probability))
    own = _word_sequences(F.col("notice"))
    share = F.size(F.array_intersect("grams_of", own)) / F.size("grams_of")
    found = best.join(F.broadcast(notices), "licence").groupBy(*key, "licence", "probability").agg(
        F.max(share).alias("similarity")
    ).withColumn("confirmed", F.col("similarity") >= least_similarity)
    # A paragraph counts where no line of it says as much.
    same = Window.partitionBy("doc_id", "block", "licence")
    line = F.max(F.when(~F.col("whole"), F.col("confirmed"))).over(same)
    paragraph = F.max(F.when(F.col("whole"), F.col("confirmed"))).over(same)
    by_paragraph = paragraph.isNotNull() & (line.isNull() | (paragraph & ~line))
    return found.withColumn("by_paragraph", by_paragraph).where("whole = by_paragraph").select(
        "doc_id", "paragraph", "licence", "probability", "similarity", "confirmed", "notice"
    )
