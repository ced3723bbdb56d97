"""Amount probing: hand-made chains, and a brute-force check on random transactions."""

from __future__ import annotations

import datetime as dt
import decimal

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardsentry.operators import follower_counts
from cardsentry.operators.follower_counts import count_smaller, last_smaller
from cardsentry.operators.probing import (
    probing_chain_members,
    probing_chains,
    probing_hit_transactions,
)
from cardsentry.schemas import FACT_TRANSACTIONS

BASE = dt.datetime(2021, 3, 1, 10, 0, 0)
WINDOW = 20 * 60


def _fact(spark, rows):
    """rows: (trans_id, card, seconds after BASE, amount, result)."""
    return spark.createDataFrame(
        [
            (tid, BASE + dt.timedelta(seconds=s), card, "PAYMENT", decimal.Decimal(amt), res, "T1",
             dt.date(2021, 3, 1))
            for tid, card, s, amt, res in rows
        ],
        FACT_TRANSACTIONS,
    )


def brute_force(rows):
    """Chains and hits straight from the rule's wording, pair by pair."""
    chains, hits = {}, set()
    cards = {r[1] for r in rows}
    for card in cards:
        mine = [r for r in rows if r[1] == card]
        for t in sorted({r[2] for r in mine if r[4] == "REJECT"}):
            anchors = [r for r in mine if r[4] == "REJECT" and r[2] == t]
            pooled = [
                f for a in anchors for f in mine
                if f[0] != a[0] and t <= f[2] <= t + WINDOW and decimal.Decimal(f[3]) < decimal.Decimal(a[3])
            ]
            pooled.sort(key=lambda f: (f[2], f[0]))
            if len(pooled) >= 3 and not any(f[4] == "SUCCESS" for f in pooled[:-1]):
                chains[(card, t)] = len(pooled)
                hits |= {r[0] for r in mine if r[4] == "SUCCESS" and t < r[2] <= t + WINDOW}
    return chains, hits


def _spark_result(spark, rows):
    fact = _fact(spark, rows)
    chains = probing_chains(fact)
    got_chains = {
        (r["card_num"], int((r["start_time"] - BASE).total_seconds())): r["chain_len"]
        for r in chains.collect()
    }
    got_hits = {r["trans_id"] for r in probing_hit_transactions(fact, chains).collect()}
    return got_chains, got_hits


def _case(spec: str, card: str):
    """'0:R100 2:R90 6:S70' -> rows, minutes to seconds."""
    out = []
    for i, tok in enumerate(spec.split()):
        minute, rest = tok.split(":")
        res = {"R": "REJECT", "S": "SUCCESS"}[rest[0]]
        out.append((f"{card}-{i:02d}", card, int(minute) * 60, rest[1:], res))
    return out


CASES = [
    ("a", "0:R100 2:R90 4:R80 6:S70", 6),
    ("b", "0:R100 2:R90 4:S80", None),
    ("c", "0:R100 2:R50 4:R80 6:S70", 6),
    ("d", "0:R100 2:R90 4:R80 20:S70", 20),
    ("e", "0:R100 2:R90 4:R80 21:S70", None),
    ("f", "0:R100 1:S500 2:R90 4:R80 6:R70", 1),
    ("g", "0:R100 2:R90 4:R80 6:S70 8:S10", None),
    ("h", "0:R100 2:R100 4:R80 6:S70", None),
    ("i", "0:R100 0:R95 2:R90 4:R80 6:S70", None),
    ("j", "0:R100 2:R90 4:R80 6:R70", None),
]


def test_hand_made_chains(spark):
    rows = [r for name, spec, _ in CASES for r in _case(spec, name)]
    _, hits = _spark_result(spark, rows)
    by_card = {}
    for tid in hits:
        card = tid.split("-")[0]
        minute = next(r[2] for r in rows if r[0] == tid) // 60
        by_card.setdefault(card, set()).add(minute)
    for name, _, expected in CASES:
        assert by_card.get(name, set()) == ({expected} if expected is not None else set()), name
    assert brute_force(rows)[1] == hits


def test_chain_across_bucket_and_midnight(spark):
    # Anchor just before midnight, followers and success after it: the
    # window spans two time buckets and two calendar days.
    start = int((dt.datetime(2021, 3, 1, 23, 55) - BASE).total_seconds())
    rows = [
        ("m0", "c1", start, "100", "REJECT"),
        ("m1", "c1", start + 120, "90", "REJECT"),
        ("m2", "c1", start + 400, "80", "REJECT"),
        ("m3", "c1", start + 1100, "70", "SUCCESS"),
    ]
    chains, hits = _spark_result(spark, rows)
    assert chains == {("c1", start): 3}
    assert hits == {"m3"}


results = st.sampled_from(["REJECT", "SUCCESS", "reject", None])
events = st.lists(
    st.tuples(
        st.sampled_from(["k1", "k2"]),
        st.integers(min_value=0, max_value=50).map(lambda m: m * 60),
        st.sampled_from(["10", "20", "30", "40", "50"]),
        results,
    ),
    min_size=1,
    max_size=14,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events)
def test_matches_brute_force(spark, evs):
    rows = [(f"t{i:03d}", card, s, amt, res) for i, (card, s, amt, res) in enumerate(evs)]
    assert _spark_result(spark, rows) == brute_force(rows)


@pytest.mark.parametrize("minutes", [19, 20])
def test_window_end_inclusive_for_followers(spark, minutes):
    rows = [
        ("w0", "c2", 0, "100", "REJECT"),
        ("w1", "c2", 60, "90", "REJECT"),
        ("w2", "c2", 120, "80", "REJECT"),
        ("w3", "c2", minutes * 60, "70", "REJECT"),
    ]
    chains, _ = _spark_result(spark, rows)
    assert chains[("c2", 0)] == 3


def brute_force_members(rows):
    """(card, start, anchor, follower) for every pair of every qualifying chain."""
    chains, _ = brute_force(rows)
    out = []
    for (card, t) in chains:
        mine = [r for r in rows if r[1] == card]
        for a in mine:
            if a[4] != "REJECT" or a[2] != t:
                continue
            for f in mine:
                if f[0] != a[0] and t <= f[2] <= t + WINDOW and decimal.Decimal(f[3]) < decimal.Decimal(a[3]):
                    out.append((card, t, chains[(card, t)], a[0], f[0], f[4]))
    return sorted(out, key=repr)


def _spark_members(spark, rows):
    got = probing_chain_members(_fact(spark, rows)).collect()
    return sorted(
        [
            (r["card_num"], int((r["start_time"] - BASE).total_seconds()), r["chain_len"],
             r["anchor_id"], r["trans_id"], r["oper_result"])
            for r in got
        ],
        key=repr,
    )


def test_chain_members_hand_made(spark):
    # Case "i" pools two anchors at minute 0; only qualifying chains list members.
    rows = [r for name, spec, _ in CASES for r in _case(spec, name)]
    got = _spark_members(spark, rows)
    assert got == brute_force_members(rows)
    assert {g[0] for g in got} == {"a", "c", "d", "f", "j"}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events)
def test_chain_members_match_brute_force(spark, evs):
    rows = [(f"t{i:03d}", card, s, amt, res) for i, (card, s, amt, res) in enumerate(evs)]
    assert _spark_members(spark, rows) == brute_force_members(rows)


def test_counting_in_runs_matches_brute_force():
    rng = np.random.default_rng(11)
    for n, most in ((1, 1), (7, 3), (200, 5), (300, 1_000)):
        values = rng.integers(0, most, n)
        start, limit = rng.integers(0, n, 400), rng.integers(0, most, 400)
        end = rng.integers(start, n + 1)
        runs = list(zip(start, end, limit))
        assert count_smaller(values, start, end, limit).tolist() == [(values[a:b] < x).sum() for a, b, x in runs]
        last = last_smaller(values, end, limit).tolist()
        assert last == [max(np.flatnonzero(values[:b] < x), default=-1) for _, b, x in runs]


def test_blocks_end_between_cards(spark, monkeypatch):
    rows = [r for name, spec, _ in CASES for r in _case(spec, name)]
    monkeypatch.setattr(follower_counts, "BLOCK_ROWS", 2)
    assert _spark_result(spark, rows) == brute_force(rows)


def test_dense_attempts_of_one_card_are_counted(spark):
    """100,000 attempts within 20 minutes, beside quiet cards."""
    n = 100_000
    # Amounts fall with time and every tenth attempt is rejected; none succeeds but the last.
    busy = spark.range(n).select(
        F.format_string("t%06d", "id").alias("trans_id"), F.lit("busy").alias("card_num"),
        F.expr("timestamp_ntz'2021-03-01 10:00:00' + make_dt_interval(0, 0, 0, id * 0.01)").alias("trans_date"),
        (F.lit(n) - F.col("id")).cast("decimal(18,2)").alias("amt"),
        F.when(F.col("id") == n - 1, "SUCCESS").when(F.col("id") % 10 == 0, "REJECT").otherwise("reject").alias("oper_result"),
    )
    quiet = _fact(spark, [r for name, spec, _ in CASES for r in _case(spec, name)])
    chains = {(r["card_num"], r["start_time"]): r["chain_len"] for r in probing_chains(
        busy.unionByName(quiet.select(busy.columns))
    ).collect()}
    assert {k: v for k, v in chains.items() if k[0] != "busy"} == {
        (r["card_num"], r["start_time"]): r["chain_len"] for r in probing_chains(quiet).collect()
    }
    found = sorted((start, length) for (card, start), length in chains.items() if card == "busy")
    assert [length for _, length in found] == [n - 1 - i for i in range(0, n - 3, 10)]
