"""Clustering, compression and packing against plain versions, on rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardsentry.llm import centroids, packing, queries, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, cluster string, code int"


def vectors(rng, rows: int, size: int) -> list[tuple]:
    """Loose groups, copies, NULLs and unusable vectors, with clashing extra columns."""
    middle = rng.normal(0, 0.3, (5, size))
    made = [(i, (middle[i % 5] + rng.normal(0, 0.05, size)).tolist(), i % 3 or None, "x", 7) for i in range(rows)]
    made += [(rows + i, made[0][1], 1, "copy", 7) for i in range(20)]
    odd = ([], [0.5] * (size - 1), None, [None] * size, [math.nan] + [0.1] * (size - 1), [math.inf] * size)
    return made + [(10_000 + i, v, 2, None, None) for i, v in enumerate(odd)] + [(3, made[3][1], 0, "x", 7)]


def usable(rows: list[tuple], size: int, scale: int) -> list[tuple[int, list[int]]]:
    return [
        (r[0], [math.floor(scale * x) for x in r[1]])
        for r in rows
        if r[1] is not None and len(r[1]) == size and all(x is not None and math.isfinite(x) for x in r[1])
    ]


def nearest(vector: list[int], choices: list[list[int]]) -> tuple[int, int]:
    return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(choices))


def moved(members: list[tuple[int, list[int]]], choices: list[list[int]]) -> list[list[int]]:
    """Every choice's place after a round: the floor of its members' mean."""
    return [
        [sum(x) // len(own) for x in zip(*own)] if (own := [v for at, v in members if at == i]) else c
        for i, c in enumerate(choices)
    ]


def test_tree_search_equals_comparing_all_centroids():
    rng = np.random.default_rng(3)
    for clusters, size, spread in ((1, 4, 9), (7, 2, 3), (40, 8, 2), (90, 3, 50)):
        points = rng.integers(-spread, spread, (clusters, size))  # many ties and equal centroids
        rows = rng.integers(-spread, spread, (500, size))
        number, distance = centroids.VantageTree(points).nearest(rows)
        apart = centroids.squared_distances(rows, points)
        assert (number == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_clusters_equal_plain_rounds(spark):
    rows = vectors(np.random.default_rng(4), 150, 6)
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), 9, 3, size=6)
    kept = usable(rows, 6, 256)
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    at = [v for _, v in order[:9]]
    for _ in range(3):
        at = moved([(nearest(v, at)[1], v) for _, v in kept], at)
    assert found.centroids.tolist() == at
    assert found.assigned.columns == ["vec_id", "label", "code", "cluster", "distance"]
    got = collections.Counter((r["vec_id"], r["distance"], r["cluster"]) for r in found.assigned.collect())
    assert got == collections.Counter((i, *nearest(v, at)) for i, v in kept)


def test_walsh_keeps_distances_and_orders_by_changes():
    assert [w.tolist() for w in vector_codes.walsh(np.eye(4, dtype=np.int64)).T] == [
        [1, 1, 1, 1], [1, 1, -1, -1], [1, -1, -1, 1], [1, -1, 1, -1],
    ]
    a, b = np.random.default_rng(1).integers(-99, 99, (2, 30, 5))
    assert (((vector_codes.walsh(a) - vector_codes.walsh(b)) ** 2).sum(1) == 8 * ((a - b) ** 2).sum(1)).all()


@pytest.mark.parametrize("parts", [1, 2, 6])
def test_codes_equal_plain_rounds(spark, parts):
    rows, width = vectors(np.random.default_rng(parts), 90, 6), 6 // parts
    found = vector_codes.compress_vectors(
        spark.createDataFrame(rows, SCHEMA).repartition(3), parts, 5, 2, size=6, scale=8  # small scale: ties
    )
    kept = usable(rows, 6, 8)
    first = sorted(kept)[:5]
    codes, errors = [""] * len(kept), [0] * len(kept)
    for p in range(parts):
        cut = slice(p * width, (p + 1) * width)
        book = [v[cut] for _, v in first]
        for _ in range(2):
            book = moved([(nearest(v[cut], book)[1], v[cut]) for _, v in kept], book)
        assert found.codebooks[p].tolist() == book
        for i, (_, v) in enumerate(kept):
            error, entry = nearest(v[cut], book)
            codes[i] += f"{entry:02x}"
            errors[i] += error
    got = collections.Counter((r["vec_id"], r["code"], r["error"]) for r in found.coded.collect())
    assert got == collections.Counter((i, c, e) for (i, _), c, e in zip(kept, codes, errors))


def test_no_or_few_vectors(spark):
    for rows in ([], [(1, None, 1, "x", 1)], [(None, [0.5] * 64, None, None, None), (2, [-0.5] * 64, 1, "", 1)]):
        table = spark.createDataFrame(rows, SCHEMA)
        few = len(rows) if len(rows) > 1 else 0
        assert centroids.cluster_vectors(table).assigned.count() == few
        assert vector_codes.compress_vectors(table).coded.count() == few


def test_too_large_components_are_refused(spark):
    with pytest.raises(Exception, match="scaled vector components"):
        centroids.cluster_vectors(spark.createDataFrame([(1, [1e30] * 64, 1, "", 1)], SCHEMA)).assigned.collect()


def test_vector_queries_on_odd_rows(spark, odd_folder):
    """The digests and sums that go with every embedding."""
    table = spark.read.parquet(f"{odd_folder}/embeddings.parquet").collect()
    kept = {r["vec_id"]: r["label"] for r in table if r["embedding"] is not None}
    clusters = queries.vector_clusters(spark, odd_folder).collect()
    assert {r["vec_id"] for r in clusters} == set(kept)
    inertia = collections.Counter()
    for r in clusters:
        inertia[r["cluster"]] += r["distance"]
    assert all((r["cluster_inertia"], r["inertia"]) == (inertia[r["cluster"]], inertia.total()) for r in clusters)
    assert len({r["centroid_sha256"] for r in clusters}) == len(inertia)
    codes, errors = queries.vector_codes_by_label(spark, odd_folder).collect(), collections.Counter()
    for r in codes:
        errors[kept[r["vec_id"]]] += r["error"]
    assert all(r["label_error"] == errors[kept[r["vec_id"]]] and len(r["code"]) == 16 for r in codes)


def one_by_one(lengths: list[int], size: int) -> list[list[int]]:
    """Fill one sequence after another, best two fit."""
    left, filled = sorted(lengths, reverse=True), []
    while left:
        own = []
        while fits := [n for n in left if n <= size - sum(own)]:
            own.append(fits[0])
            left.remove(fits[0])
        most = size - sum(own) + own[-1]
        pairs = {(a + b, a, b) for i, a in enumerate(left) for b in left[i + 1 :] if own[-1] < a + b <= most}
        if sum(own) < size and pairs:
            left = sorted([*left, own.pop()], reverse=True)
            for n in max(pairs)[1:]:
                own.append(n)
                left.remove(n)
        filled.append(own)
    return filled


def test_plan_fills_as_many_sequences_as_one_by_one():
    rng = random.Random(7)
    for size, documents in ((5, 9), (20, 60), (20, 400), (64, 150)):
        for _ in range(15):
            lengths = [min(size, 1 + int(rng.expovariate(3 / size))) for _ in range(documents)]
            counts = np.bincount(lengths, minlength=size + 1)
            used, sequences = collections.Counter(), collections.defaultdict(list)
            plan = packing.packing_plan(counts, size).tolist()
            for run, (n, first, uses, sequence, start) in enumerate(plan):
                following = plan[run + 1][1] if run + 1 < len(plan) and plan[run + 1][0] == n else counts[n]
                assert first == used[n]
                used[n] = following
                for i in range(following - first):
                    sequences[sequence + i // uses].append((start + i % uses * n, n))
            assert used == collections.Counter(lengths)
            for own in sequences.values():
                ends = [0, *(at + n for at, n in sorted(own))]
                assert ends[:-1] == [at for at, _ in sorted(own)] and ends[-1] <= size
            assert len(sequences) == len(one_by_one(lengths, size))


def test_packed_documents_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    plain = Tokenizer.from_file(f"{path}.json")
    plain.encode_special_tokens = True
    rng = random.Random(1)
    words = ["the", "sea's", "schöne", "123", "!?", "\n\n", "  ", "\t x", "a  b", "\x1c", "<|endoftext|>", "漢字"]
    texts = [None, "", " ", "one", "one", " 　 \n", *(" ".join(rng.choices(words, k=n)) for n in range(1, 90))]
    rows = [(i if i % 10 else None, t, i, "x") for i, t in enumerate([*texts, "word " * 500])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, sequence_id string").repartition(4)
    packed = packing.pack_documents(docs, f"{path}.tiktoken", 64).cache()
    pieces = collections.defaultdict(list)
    for r in sorted(packed.collect(), key=lambda r: r["piece"]):
        assert r["length"] == len(r["ids"]) <= 64 and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        if r["doc_id"] is not None:
            assert r["start"] == len(sum(pieces[r["doc_id"]], [])) and r["piece"] == len(pieces[r["doc_id"]])
            pieces[r["doc_id"]].append(r["ids"])
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
            assert sum(pieces[doc_id], []) == ids
            assert len(pieces[doc_id]) == -(-len(ids) // 64) and all(len(p) == 64 for p in pieces[doc_id][1:])
    whole = {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    assert sorted(whole) == list(range(len(whole)))
    for r in packed.collect():
        assert whole[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]] == r["ids"]
    assert packing.pack_documents(docs.limit(0), f"{path}.tiktoken").count() == 0
