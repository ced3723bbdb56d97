"""Approximate reports stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cardsentry.operators import analytics
from cardsentry.plans import queries


def _fact(spark, folder):
    return queries.loaded_transactions(queries.raw(spark, folder))


def test_distinct_cards_per_terminal_day_within_five_percent(spark, small_folder):
    fact = _fact(spark, small_folder)
    exact = (
        fact.where(F.col("terminal").isNotNull() & F.col("card_num").isNotNull())
        .groupBy("terminal", F.to_date("trans_date").alias("tx_date"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("card_num").alias("cards"))
    )
    got = analytics.approx_distinct_cards_per_terminal_day(fact)
    rows = got.join(exact, ["terminal", "tx_date"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r["tx_count"] == r["n"]
        assert abs(r["cards_estimate"] - r["cards"]) <= math.ceil(0.05 * r["cards"])


def test_daily_distinct_cards_within_two_percent(spark, small_folder):
    fact = _fact(spark, small_folder).where(F.col("card_num").isNotNull())
    exact = {
        r["d"]: r["c"]
        for r in fact.groupBy(F.to_date("trans_date").alias("d")).agg(F.count_distinct("card_num").alias("c")).collect()
    }
    exact[None] = fact.select("card_num").distinct().count()
    got = {r["tx_date"]: r["cards_estimate"] for r in analytics.approx_daily_distinct_cards(fact).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= math.ceil(0.02 * v)


def test_quantiles_rank_within_one_percent(spark, small_folder):
    fact = _fact(spark, small_folder)
    got = analytics.approx_amount_quantiles(fact).collect()
    groups = {}
    for r in fact.select("oper_type", "oper_result", "amt").collect():
        groups.setdefault((r["oper_type"], r["oper_result"]), []).append(r["amt"])
    assert {(r["oper_type"], r["oper_result"]) for r in got} == set(groups)
    for r in got:
        amounts = sorted(groups[(r["oper_type"], r["oper_result"])])
        n = len(amounts)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in amounts
            lo = sum(1 for a in amounts if a < v)
            hi = sum(1 for a in amounts if a <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_cards_bounds(spark, small_folder):
    fact = _fact(spark, small_folder).where(F.col("card_num").isNotNull())
    n = fact.count()
    exact = {r["card_num"]: r["c"] for r in fact.groupBy("card_num").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["card_num"]: r["count_estimate"] for r in analytics.heavy_cards(fact).collect()}
    for card, c in exact.items():
        if c > 0.0005 * n:
            assert card in got
        if c < (0.0005 - 0.0001) * n:
            assert card not in got
    for card, est in got.items():
        assert exact[card] - 0.0001 * n <= est <= exact[card]
