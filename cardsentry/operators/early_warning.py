"""How likely amount probing on a card is to succeed within the next 20 minutes.

What matters is what the card did in the 20 minutes up to a transaction: how often it was
used, rejected and accepted, and whether this amount is below the one rejected before.  Each
combination is a state.  The model is a table of at most 168 states that counts how many
past transactions were in each, and on how many of them a success of probing followed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.columns import epoch_micros
from cardsentry.operators.follower_counts import SLICE_WINDOWS
from cardsentry.operators.probing import WINDOW_MINUTES, probing_chains, probing_hit_transactions
from cardsentry.operators.relational import with_scalar
from cardsentry.schemas import RESULT_REJECT, RESULT_SUCCESS
from cardsentry.session import stored

WINDOW = WINDOW_MINUTES * 60 * 1_000_000  # microseconds
SLICE = SLICE_WINDOWS * WINDOW
#: The parts of a state with their highest count.
MOST = {"uses": 6, "rejects": 3, "successes": 2}
STATE = [*MOST, "below_rejected"]
#: A state's rate is drawn towards that of all transactions by this many of them.
PRIOR_ROWS = 20


def _slice(t: Column) -> Column:
    return F.floor(t / F.lit(SLICE))


def _moment(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def card_states(fact: DataFrame) -> DataFrame:
    """Every transaction with a card, and the card's state at that time.

    Only transactions dated no later count.  Time is cut into slices, so that a busy card
    is spread over tasks; the last 20 minutes of a slice also stand in the next one.
    """
    t, own = F.col("t"), F.col("slice") == _slice(F.col("t"))
    near_end = (_slice(t) + 1) * SLICE - t <= WINDOW
    rows = (
        fact.where(F.col("card_num").isNotNull())
        .select("trans_id", "trans_date", "card_num", "amt", "oper_result", epoch_micros("trans_date").alias("t"))
        .withColumn("slice", F.explode(F.when(near_end, F.array(_slice(t), _slice(t) + 1)).otherwise(F.array(_slice(t)))))
    )
    by_time = Window.partitionBy("card_num", "slice").orderBy("t")
    so_far = by_time.rangeBetween(Window.unboundedPreceding, 0)
    too_old = by_time.rangeBetween(Window.unboundedPreceding, -WINDOW - 1)

    def recent(name: str, condition: Column) -> Column:
        count = F.count_if(condition).over(so_far) - F.count_if(condition).over(too_old)
        return F.least(count, F.lit(MOST[name])).cast("int").alias(name)

    rejected = F.col("oper_result") == RESULT_REJECT
    last = F.max(F.when(rejected, F.struct("t", "amt"))).over(by_time.rangeBetween(Window.unboundedPreceding, -1))
    return rows.select(
        "trans_id", "trans_date", "card_num", "t", "slice", "amt", last.alias("last"),
        recent("uses", F.lit(True)), recent("rejects", rejected), recent("successes", F.col("oper_result") == RESULT_SUCCESS),
    ).where(own).select(
        "trans_id", "trans_date", "card_num", "t", "slice", *MOST,
        F.coalesce((t - F.col("last.t") <= WINDOW) & (F.col("amt") < F.col("last.amt")), F.lit(False)).alias("below_rejected"),
    )


def with_outcome(states: DataFrame, hits: DataFrame) -> DataFrame:
    """``states`` with ``positive``: one of ``hits`` follows on the card, at most 20 minutes later."""
    t = F.col("t")
    near_start = t - _slice(t) * SLICE <= WINDOW
    successes = hits.select("card_num", epoch_micros("trans_date").alias("t")).withColumn(
        "slice", F.explode(F.when(near_start, F.array(_slice(t), _slice(t) - 1)).otherwise(F.array(_slice(t))))
    ).withColumn("hit", t)
    backwards = Window.partitionBy("card_num", "slice").orderBy("back").rangeBetween(Window.unboundedPreceding, -1)
    return (
        states.unionByName(successes, allowMissingColumns=True).withColumn("back", -t)
        .withColumn("next", F.min("hit").over(backwards)).where("hit is null")
        .select(*states.columns, F.coalesce(F.col("next") - t <= WINDOW, F.lit(False)).alias("positive"))
    )


def learn_risks(fact: DataFrame, before: dt.datetime) -> DataFrame:
    """The model: per state, the transactions before a time and how many were ``positives``.

    Nothing from ``before`` on is read.  The last 20 minutes are left out, as what followed
    them isn't known yet.
    """
    past = fact.where(F.col("trans_date") < _moment(before))
    known = F.col("trans_date") < _moment(before - dt.timedelta(minutes=WINDOW_MINUTES))
    hits = probing_hit_transactions(past, stored(probing_chains(past), "probing-chains"))
    return with_outcome(card_states(past), hits).where(known).groupBy(*STATE).agg(
        F.count(F.lit(1)).alias("seen"), F.count_if("positive").alias("positives")
    )


def score_risks(fact: DataFrame, model: DataFrame, since: dt.datetime) -> DataFrame:
    """The risk, from 0 to 1, of every transaction with a card from ``since`` on.

    A state that the model hasn't seen gets the rate of all transactions.
    """
    needed = fact.where(F.col("trans_date") >= _moment(since - dt.timedelta(minutes=WINDOW_MINUTES)))
    states = card_states(needed).where(F.col("trans_date") >= _moment(since))
    rate = model.agg(F.coalesce(F.sum("positives") / F.sum("seen"), F.lit(0.0)).alias("rate"))
    risk = (F.coalesce("positives", F.lit(0)) + F.col("rate") * PRIOR_ROWS) / (F.coalesce("seen", F.lit(0)) + PRIOR_ROWS)
    # The model has one row per state.
    return with_scalar(states.join(F.broadcast(model), STATE, "left"), rate, "rate").select(
        "trans_id", "trans_date", "card_num", risk.alias("risk")
    )
