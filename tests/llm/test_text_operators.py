"""Document operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cardsentry.llm import benchmarks, bpe, hosts, language, licences, repeats, sharding, simhash, suffixes

SCHEMA = "doc_id long, text string, lang string, source string, fp string, key long, place string"
PROSE = {
    "en": "the ship sails across the cold sea while sailors sing about their distant homes",
    "de": "das schiff fährt über die kalte see während matrosen von ihrer heimat singen",
    "fr": "le navire traverse la mer froide pendant que les marins chantent leur pays",
}


def prose(rng, lang: str, words: int) -> str:
    return " ".join(rng.choice(PROSE[lang].split(), words))


@pytest.fixture(scope="module")
def rows():
    """Texts in three languages with copies, shared passages and odd rows; made up."""
    rng = np.random.default_rng(5)
    texts = [prose(rng, ("en", "de", "fr")[i % 3], 60 + i) for i in range(60)]
    shared = prose(rng, "en", 40)
    texts += [f"{prose(rng, 'en', 30)} {shared} {prose(rng, 'de', 30)}" for _ in range(12)]
    texts += texts[:6] + [texts[7] + " end", "a" * 450, "a" * 450, "é" * 130, "é" * 130]
    texts += ["", None, None, " \n\t ", "One", "12 34 !!", "\n".join(["same line here"] * 30)]
    texts.append(prose(rng, "fr", 20_000))
    return [
        (i, t, None if i % 9 == 0 else ("en", "de", "fr")[i % 3], f"s{i % 4}" if i % 11 else None, "x", 7, "y")
        for i, t in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_suffix_array_sorts_like_brute_force():
    rng = np.random.default_rng(2)
    for letters in (1, 2, 3, 256):
        for _ in range(20):
            text = rng.integers(0, letters, rng.integers(1, 200)).astype(np.uint8)
            raw, order = text.tobytes(), suffixes.suffix_array(text, 50)
            assert sorted(order.tolist()) == list(range(len(raw)))
            keys = [raw[i : i + 50].ljust(50, b"\0") for i in order]
            assert keys == sorted(keys)
            alike = suffixes.agrees_with_previous(text, order, 11)
            for i in range(1, len(order)):
                a, b = (raw[order[j] : order[j] + 11] for j in (i, i - 1))
                assert alike[i] == (a == b and len(a) == 11)


def remaining(rows) -> dict:
    """What a scan over all 100-byte strings, in order, leaves of each text."""
    seen, left = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(raw[i : i + 100])
        left[doc_id] = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
    return left


@pytest.mark.parametrize("many", [10_000, 2])
def test_repeats_are_removed_exactly(docs, rows, monkeypatch, many):
    monkeypatch.setattr(repeats, "MANY", many)
    found = repeats.remove_repeats(docs)
    assert found.columns == [*docs.columns, "kept", "removed"]
    assert {k: bytes(r["kept"]) for k, r in by_id(found).items()} == remaining(rows)


def test_repeated_and_missing_ids_are_documents_of_their_own(spark):
    text = "0123456789" * 9 + "abcdefghijklm"
    df = spark.createDataFrame([(4, text), (4, text), (None, text), (2, "x")], "doc_id long, text string")
    left = sorted(len(r["kept"]) for r in repeats.remove_repeats(df).collect())
    assert left == [0, 0, 1, len(text)]


def test_the_largest_ids_can_repeat(spark):
    last, text = (1 << 63) - 1, "".join(f"{i:03}" for i in range(40))
    for ids in ([last, last, None, 5 * 10**18], [last, None]):
        docs = spark.createDataFrame([(i, text) for i in ids], "doc_id long, text string")
        left = sorted(len(r["kept"]) for r in repeats.remove_repeats(docs).collect())
        assert left == [0] * (len(ids) - 1) + [len(text)]


def test_near_duplicates_match_all_pairs(docs, rows):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []

    shingles = docs.sparkSession.createDataFrame(
        [(r[0], s) for r in rows for s in fingerprint(r[1])], "doc_id long, s string"
    )
    bits = [F.sum(F.shiftright(F.xxhash64("s"), k).bitwiseAND(1)) * 2 > F.count("s") for k in range(64)]
    votes = {r[0]: r[1:] for r in shingles.groupBy("doc_id").agg(*bits).collect()}
    want = {r[0]: sum(1 << k for k, b in enumerate(votes.get(r[0], ())) if b) for r in rows}
    group = {i: i for i in want}
    for _ in want:
        for a in want:
            group[a] = min(group[b] for b in want if (want[a] ^ want[b]).bit_count() <= 2)
    got = by_id(simhash.near_duplicates(docs))
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == want
    assert {i: r["component_id"] for i, r in got.items()} == group


def test_languages_of_held_out_texts(docs, rows):
    model = language.train(docs.where("text is not null and length(text) > 200"), F.col("doc_id") % 5 != 0)
    rng = np.random.default_rng(9)
    texts = [(i, prose(rng, lang, 30), lang) for i, lang in enumerate(PROSE)]
    held_out = docs.sparkSession.createDataFrame([*texts, (7, None, ""), (8, "12 !", "")], "doc_id long, text string, own string")
    got = by_id(language.identify(held_out, model))
    assert [got[i]["lang_pred"] for i in (0, 1, 2, 7, 8)] == ["en", "de", "fr", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert got[7]["lang_rejected"] and got[8]["lang_rejected"]
    assert language.train(docs.limit(0), F.lit(True)) is None
    assert by_id(language.identify(held_out, None))[0]["lang_pred"] == "und"


def test_long_texts_are_cut_between_words(monkeypatch):
    text = "  ".join(PROSE.values()) * 3 + "x" * 40
    whole = [a.tolist() for a in language.subword_counts(text)]
    monkeypatch.setattr(language, "PIECE_CHARS", 7)
    assert [a.tolist() for a in language.subword_counts(text)] == whole


def test_a_cut_leaves_whole_characters(spark):
    shared = "".join(map(chr, range(0xE0, 0xFF))) + "0123456789abcdefghijklmnopqrstuvwxyzA"  # 99 bytes
    rows = [(1, f"a{shared}à"), (2, f"�b{shared}â�")]  # the last letters share their first byte
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r["doc_id"]: r["kept"] for r in repeats.remove_repeats(df, whole_characters=True).collect()}
    assert kept == {1: rows[0][1], 2: "�b�"}


def test_tokens_equal_the_public_encoder(spark, docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = bpe.load_vocabulary(spark, path)
    ranks = bpe._ranks(vocabulary.value[0])
    pattern = bpe.SPLIT_PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
    public = tiktoken.Encoding("own", pat_str=pattern.replace(r"[^\s", r"[^\s"), mergeable_ranks=ranks, special_tokens={})
    odd = [(1000, "we'll  see 　x \x1c y <|endoftext|> \r\n\r\n", *rows[0][2:]), (1001, "日本語 👩‍👩‍👧", *rows[0][2:])]
    both = docs.unionByName(spark.createDataFrame(odd, SCHEMA))
    got = by_id(bpe.decode(bpe.encode(both, vocabulary), vocabulary))
    assert by_id(bpe.encode_and_decode(both, vocabulary)) == got
    for doc_id, text, *_ in [*rows, *odd]:
        assert got[doc_id]["token_ids"] == public.encode_ordinary(text or "")
        assert bytes(got[doc_id]["decoded"]) == (text or "").encode()


def test_perfect_hash_has_a_slot_for_every_key():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(3_000)]
    hashed = bpe.PerfectHash.of(keys)
    assert sorted(map(hashed.slot, keys)) == list(range(3_000))


def test_word_rules_match_brute_force(docs, rows):
    got = by_id(hosts.host_quality(docs))
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = got[doc_id]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_repeat_words"] == len(again)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(again) > len(words))


def test_a_failing_host_takes_its_documents_along(spark):
    rows = [(i, "bad", i >= 2) for i in range(200)] + [(200 + i, f"good{i % 20}", i % 50 == 0) for i in range(2_000)]
    rules = spark.createDataFrame(rows, "doc_id long, host string, base_failed boolean")
    verdicts = {r["host"]: r["host_rejected"] for r in hosts.host_verdicts(rules).collect()}
    assert verdicts.pop("bad") and not any(verdicts.values())


def test_shards_hold_equal_bytes(docs, rows):
    got = sharding.shard_documents(docs.where("length(text) < 2000 or text is null"), shards=5).collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in got:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert set(sizes) == set(range(5)) and max(sizes.values()) - min(sizes.values()) < 1500
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(got) == len(rows) - 1


def test_edited_benchmark_items_are_found(spark):
    rng = np.random.default_rng(4)
    # Made-up passages from made-up words.
    words = ["".join(rng.choice(list("abcdeiou"), 5)) for _ in range(900)]
    items = [" ".join(rng.choice(words, 30)) for _ in range(12)]
    edited = items[3].split()
    edited[5], edited[17] = "changed", "words"
    del edited[24]
    filler = " ".join(rng.choice(words, 200))
    texts = [f"{filler} {items[0].upper()}, {filler}", f"{filler} {' '.join(edited)}", filler, None, "", items[1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    found = benchmarks.contaminated_passages(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 3), (5, 1)}
    assert benchmarks.contaminated_passages(docs, benchmark.limit(0)).count() == 0


def test_copies_with_edits_all_over_are_found(spark):
    rng = np.random.default_rng(6)
    # Made-up passages from made-up words.
    words = ["".join(rng.choice(list("abcdeiou"), 5)) for _ in range(900)]
    items = [" ".join(rng.choice(words, 36)) for _ in range(40)]
    texts = []
    for item in items[:30]:  # every fifth word is another one, from a random place on
        shift = rng.integers(5)
        texts.append(" ".join("other" if i % 5 == shift else w for i, w in enumerate(item.split())))
    for item in items[30:]:  # no three words in a row are left
        texts.append(" ".join(f"{w} added" if i % 2 else w for i, w in enumerate(item.split())))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = benchmarks.contaminated_passages(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(40)}


def test_licence_notices_are_told_apart(spark, docs):
    model = licences.LicenceModel(licences.ordinary_paragraphs(docs))
    texts = [
        "Some text.\nReleased under the MIT License.", "x\n\nLicensed under the Apache License, Version 2.0.",
        "the ship sails", None, "", "this one is licensed to carry sailors",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licences.licence_notices(rows, model).where("confirmed").collect()
    assert {(r["doc_id"], r["paragraph"], r["licence"]) for r in found} == {(0, 1, "mit"), (1, 2, "apache")}


def test_ordinary_text_with_words_of_notices_hides_none(spark):
    # Made-up paragraphs: a heading, and prose that uses the words of notices.
    ordinary = [
        "MIT License", "The seats were reserved and the rights of the guests were read out.",
        "He released the birds under the bridge.", "A licensed pilot has a license for this version.",
    ] * 20 + list(PROSE.values())
    model = licences.LicenceModel(ordinary)
    texts = ["Released under the MIT License.", "All rights reserved.", *ordinary[1:4]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licences.licence_notices(rows, model).collect()
    assert {(r["doc_id"], r["licence"]) for r in found if r["confirmed"]} == {(0, "mit"), (1, "proprietary")}
    assert len(found) == 2


def test_wrapped_licence_notices_are_found(spark, docs):
    model = licences.LicenceModel(licences.ordinary_paragraphs(docs))
    texts = [
        """the ship sails

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software.""",
        """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# the ship sails""",
        """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:""",
        "the ship sails\nAll rights reserved.\nacross the sea",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licences.licence_notices(rows, model).where("confirmed").collect()
    assert sorted((r["doc_id"], r["paragraph"], r["licence"]) for r in found) == [
        (0, 2, "mit"), (1, 0, "gpl"), (2, 0, "bsd"), (3, 1, "proprietary"),
    ]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert hosts.host_quality(none).count() == 0
    assert sharding.shard_documents(none, shards=8).count() == 0
