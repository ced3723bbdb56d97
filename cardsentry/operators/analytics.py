"""Operational reports over the loaded facts and the fraud hits.

All reports are single aggregations with map-side partial aggregation, so a
hot terminal or card costs one partial row per task, not one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.columns import date_literal, epoch_micros, hour_start
from cardsentry.operators.relational import global_rank, with_scalar
from cardsentry.schemas import RESULT_REJECT, RESULT_SUCCESS, TOTAL_AMOUNT_TYPE


def _total_amt():
    return F.sum("amt").cast(TOTAL_AMOUNT_TYPE).alias("total_amt")


def daily_transaction_summary(fact: DataFrame) -> DataFrame:
    """Per calendar day of the transaction: counts by result, total amount, distinct cards."""
    res = F.col("oper_result")
    return fact.groupBy(F.to_date("trans_date").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count_if(res == RESULT_SUCCESS).alias("success_count"),
        F.count_if(res == RESULT_REJECT).alias("reject_count"),
        F.count_if(res.isNull() | ~res.isin(RESULT_SUCCESS, RESULT_REJECT)).alias("other_count"),
        _total_amt(),
        F.count_distinct("card_num").alias("distinct_cards"),
    )


def terminal_daily_volume(fact: DataFrame) -> DataFrame:
    """Per terminal and day: transactions, rejections, amount and distinct cards."""
    return (
        fact.where(F.col("terminal").isNotNull())
        .groupBy("terminal", F.to_date("trans_date").alias("tx_date"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.count_if(F.col("oper_result") == RESULT_REJECT).alias("reject_count"),
            _total_amt(),
            F.count_distinct("card_num").alias("distinct_cards"),
        )
    )


def card_hourly_activity(fact: DataFrame) -> DataFrame:
    """Per card and clock hour: transactions, distinct terminals and amount."""
    return (
        fact.where(F.col("card_num").isNotNull())
        .groupBy("card_num", hour_start("trans_date").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.count_distinct("terminal").alias("distinct_terminals"),
            _total_amt(),
        )
    )


def rejection_rate_by_terminal(fact: DataFrame) -> DataFrame:
    """Terminals ranked by their share of rejected transactions, then volume, then id."""
    per = (
        fact.where(F.col("terminal").isNotNull())
        .groupBy("terminal")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.count_if(F.col("oper_result") == RESULT_REJECT).alias("reject_count"),
        )
        .withColumn("reject_share", F.col("reject_count") / F.col("tx_count"))
    )
    ranked = global_rank(
        per, [F.col("reject_share").desc(), F.col("tx_count").desc(), F.col("terminal").asc()]
    )
    return ranked.select("terminal", "tx_count", "reject_count", "reject_share", "rank")


def top_terminals_by_volume(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest terminals and their share of all loaded transactions.

    The top ``k`` come from a distributed take-ordered; only ``k`` rows are
    ranked in one place.
    """
    total = fact.agg(F.count(F.lit(1)).alias("n"))
    top = (
        fact.where(F.col("terminal").isNotNull())
        .groupBy("terminal")
        .agg(F.count(F.lit(1)).alias("tx_count"))
        .orderBy(F.col("tx_count").desc(), F.col("terminal").asc())
        .limit(k)
    )
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("tx_count").desc(), F.col("terminal").asc())),
    )
    return with_scalar(ranked, total, "n").select(
        F.col("rank").cast("int").alias("rank"), "terminal", "tx_count",
        (F.col("tx_count") / F.col("n")).alias("share"),
    )


def approx_distinct_cards_per_terminal_day(fact: DataFrame, log2_size: int = 13) -> DataFrame:
    """Per terminal and day: exact transaction count and a HyperLogLog estimate of distinct cards."""
    return (
        fact.where(F.col("terminal").isNotNull() & F.col("card_num").isNotNull())
        .groupBy("terminal", F.to_date("trans_date").alias("tx_date"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("card_num", log2_size)).alias("cards_estimate"),
        )
    )


def approx_daily_distinct_cards(fact: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Estimated active cards per day, plus one row with a NULL date for the whole period."""
    return (
        fact.where(F.col("card_num").isNotNull())
        .rollup(F.to_date("trans_date").alias("tx_date"))
        .agg(F.approx_count_distinct("card_num", rsd).alias("cards_estimate"))
    )


def approx_amount_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per operation type and result."""
    q = F.percentile_approx("amt", [0.5, 0.9, 0.99], accuracy)
    return (
        fact.groupBy("oper_type", "oper_result")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "oper_type", "oper_result", "n",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        )
    )


def heavy_cards(fact: DataFrame, phi: float = 0.0005) -> DataFrame:
    """Cards making more than ``phi`` of all transactions with a card.

    Counts come from one partial aggregation per card; the total is the
    one-row sum of those counts, broadcast back, so the fact is read once.
    The counts are exact, which is within any error bound.
    """
    counts = (
        fact.where(F.col("card_num").isNotNull())
        .groupBy("card_num")
        .agg(F.count(F.lit(1)).alias("count_estimate"))
    )
    total = counts.agg(F.sum("count_estimate").alias("n"))
    return (
        with_scalar(counts, total, "n")
        .where(F.col("count_estimate") > F.lit(phi) * F.col("n"))
        .select("card_num", "count_estimate")
    )


def client_fraud_profile(hits: DataFrame) -> DataFrame:
    """Per passport: the rules that hit it, hit and transaction counts, first and last hit."""
    return hits.groupBy("passport").agg(
        F.array_sort(F.collect_set("event_type")).alias("rules"),
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("trans_id").alias("transactions"),
        F.min("event_dt").alias("first_event"),
        F.max("event_dt").alias("last_event"),
    )


def fraud_hits_by_rule_day(hits: DataFrame) -> DataFrame:
    """Hits and distinct affected passports per rule and day."""
    return hits.groupBy("event_type", F.to_date("event_dt").alias("event_date")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("passport").alias("passports"),
    )


def last_hit_per_passport(hits: DataFrame) -> DataFrame:
    """Per passport: its latest hit's name and phone (ties to the smallest id) and hit count."""
    best = F.min(
        F.struct(
            (-epoch_micros("event_dt")).alias("k"),
            F.col("trans_id"), F.col("fio"), F.col("phone"), F.col("event_dt"),
        )
    )
    return hits.groupBy("passport").agg(best.alias("b"), F.count(F.lit(1)).alias("hits")).select(
        "passport",
        F.col("b.fio").alias("fio"),
        F.col("b.phone").alias("phone"),
        F.col("b.event_dt").alias("last_event_dt"),
        "hits",
    )


def expiring_documents(
    accounts: DataFrame,
    card_holders: DataFrame,
    as_of: dt.date = dt.date(2021, 3, 1),
    horizon_days: int = 30,
) -> DataFrame:
    """Passports and account contracts ending from ``as_of`` to ``as_of + horizon_days``, with the holder."""
    lo = date_literal(as_of)
    hi = date_literal(as_of + dt.timedelta(days=horizon_days))
    passports = card_holders.where(F.col("passport_valid_to").between(lo, hi)).select(
        F.lit("passport").alias("doc_kind"),
        F.col("passport_num").alias("doc_id"),
        "client_id",
        F.col("passport_valid_to").alias("valid_to"),
    )
    contracts = accounts.where(F.col("valid_to").between(lo, hi)).select(
        F.lit("account").alias("doc_kind"),
        F.col("account").alias("doc_id"),
        F.col("client").alias("client_id"),
        "valid_to",
    )
    return passports.unionByName(contracts).distinct()
