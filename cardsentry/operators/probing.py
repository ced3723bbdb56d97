"""Amount probing: a rejection, then smaller attempts on the card within 20 minutes.

Chains are found by counting each rejection's followers in the card's order of time, see
:mod:`cardsentry.operators.follower_counts`, never by pairing them up.  Only the members
of chains that qualify are listed pair by pair.  For that, and to find the successes after
a chain's start, time is cut into buckets as wide as the window: what starts in bucket
``k`` can only reach buckets ``k`` and ``k + 1``, so it is emitted into both and the join
key becomes ``(card, bucket)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import epoch_micros
from cardsentry.operators.follower_counts import follower_counts
from cardsentry.operators.relational import possible_matches
from cardsentry.schemas import RESULT_REJECT, RESULT_SUCCESS
from cardsentry.session import stored

WINDOW_MINUTES = 20
MIN_FOLLOWERS = 3


def _bucketed(fact: DataFrame, window_us: int) -> DataFrame:
    return (
        fact.where(F.col("card_num").isNotNull() & F.col("trans_date").isNotNull())
        .select("trans_id", "card_num", "trans_date", "amt", "oper_result")
        .withColumn("t", epoch_micros("trans_date"))
        .withColumn("bucket", F.floor(F.col("t") / F.lit(window_us)))
    )


def _two_buckets(df: DataFrame) -> DataFrame:
    """Each row once in its own bucket and once in the next one."""
    return df.withColumn("bucket", F.explode(F.array(F.col("bucket"), F.col("bucket") + 1)))


def probing_pairs(
    fact: DataFrame, window_minutes: int = WINDOW_MINUTES, anchors: DataFrame | None = None
) -> DataFrame:
    """Every (anchor, follower) pair of the rule, one row each; only those of ``anchors`` (stored), if given.

    An anchor is a transaction whose result is exactly ``REJECT``.  Its
    followers are the card's other transactions from the anchor's time to
    ``window_minutes`` later, both ends included, with an amount strictly
    below the anchor's.  Rows carry the card, the anchor's time as
    ``start_time``, the anchor's id and the follower's id, time, amount and
    result.
    """
    window_us = window_minutes * 60 * 1_000_000
    tx = _bucketed(fact, window_us)
    starts = tx if anchors is None else _bucketed(anchors, window_us)
    anchors = _two_buckets(
        starts.where(F.col("oper_result") == RESULT_REJECT).select(
            "card_num",
            "bucket",
            F.col("trans_id").alias("a_id"),
            F.col("trans_date").alias("start_time"),
            F.col("t").alias("a_t"),
            F.col("amt").alias("a_amt"),
        )
    )
    reached = tx if starts is tx else possible_matches(tx, ["card_num", "bucket"], anchors.select("card_num", "bucket"))
    followers = reached.select(
        "card_num",
        "bucket",
        F.col("trans_id").alias("f_id"),
        F.col("trans_date").alias("f_ts"),
        F.col("t").alias("f_t"),
        F.col("amt").alias("f_amt"),
        F.col("oper_result").alias("f_result"),
    )
    cond = (
        (anchors["card_num"] == followers["card_num"])
        & (anchors["bucket"] == followers["bucket"])
        & (followers["f_t"] >= anchors["a_t"])
        & (followers["f_t"] <= anchors["a_t"] + F.lit(window_us))
        & (followers["f_amt"] < anchors["a_amt"])
        & (followers["f_id"] != anchors["a_id"])
    )
    return anchors.join(followers, cond).select(
        anchors["card_num"], "start_time", "a_id", "f_id", "f_ts", "f_amt", "f_result",
    )


def probing_chains(
    fact: DataFrame, window_minutes: int = WINDOW_MINUTES, min_followers: int = MIN_FOLLOWERS
) -> DataFrame:
    """Qualifying probing chains per card and anchor time.

    Followers (see :func:`probing_pairs`) of all anchors of one card at one
    time are pooled, duplicates kept, and ordered by time then id.  A chain
    qualifies with at least ``min_followers`` followers and no ``SUCCESS``
    before its last position; because pooled copies of the last follower
    stand before it, a success counts against the chain unless it is that
    one copy.
    """
    chains = follower_counts(fact, window_minutes).groupBy("card_num", "start_time").agg(
        F.sum("followers").alias("chain_len"),
        F.sum("successes").alias("successes"),
        F.max(F.struct("last_ts", "last_id", "last_success")).alias("last"),
    )
    early_successes = F.col("successes") - F.when(F.col("last.last_success"), 1).otherwise(0)
    return chains.where((F.col("chain_len") >= min_followers) & (early_successes == 0)).select(
        "card_num", "start_time", F.col("chain_len").cast("bigint").alias("chain_len")
    )


def probing_chain_members(
    fact: DataFrame, window_minutes: int = WINDOW_MINUTES, min_followers: int = MIN_FOLLOWERS
) -> DataFrame:
    """The followers of every qualifying chain, one row per (anchor, follower) pair.

    Lets an analyst see which attempts made a chain qualify: the chain's
    card, start time and length, the anchor that reached the follower, and
    the follower's id, time, amount and result.  Joined on the chain key,
    so no chain is gathered into one row or task.
    """
    chains = stored(probing_chains(fact, window_minutes, min_followers), "probing-chains")
    starts = chains.select("card_num", F.col("start_time").alias("trans_date"))
    key = ["card_num", "trans_date"]
    rejected = possible_matches(fact.where(F.col("oper_result") == RESULT_REJECT), key, starts)
    anchors = stored(rejected.join(starts, key, "left_semi"), "chain-anchors")
    return probing_pairs(fact, window_minutes, anchors).join(chains, ["card_num", "start_time"]).select(
        "card_num",
        "start_time",
        "chain_len",
        F.col("a_id").alias("anchor_id"),
        F.col("f_id").alias("trans_id"),
        F.col("f_ts").alias("trans_date"),
        F.col("f_amt").alias("amt"),
        F.col("f_result").alias("oper_result"),
    )


def probing_hit_transactions(
    fact: DataFrame, chains: DataFrame, window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Successful transactions on a chain's card after its start and at most the window later.

    Any success counts, whatever its amount or position; one hit by several
    chains is returned once.  Pass ``chains`` stored, as they are read twice.
    """
    window_us = window_minutes * 60 * 1_000_000
    tx = _bucketed(fact, window_us).where(F.col("oper_result") == RESULT_SUCCESS)
    starts = _two_buckets(
        chains.select(
            F.col("card_num").alias("c_card"),
            epoch_micros("start_time").alias("s_t"),
        ).withColumn("bucket", F.floor(F.col("s_t") / F.lit(window_us)))
    ).withColumnRenamed("bucket", "c_bucket")
    tx = possible_matches(tx, ["card_num", "bucket"], starts.select("c_card", "c_bucket"))
    cond = (
        (tx["card_num"] == starts["c_card"])
        & (tx["bucket"] == starts["c_bucket"])
        & (tx["t"] > starts["s_t"])
        & (tx["t"] <= starts["s_t"] + F.lit(window_us))
    )
    return tx.join(starts, cond, "left_semi").select("trans_id", "trans_date", "card_num")
