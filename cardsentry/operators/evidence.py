"""The transactions that prove each row of the fraud report, for investigators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import hour_start
from cardsentry.operators.fraud import latest_hit_per_pair
from cardsentry.operators.probing import WINDOW_MINUTES, probing_pairs
from cardsentry.operators.relational import possible_matches
from cardsentry.schemas import (
    RESULT_REJECT,
    RULE_AMOUNT_PROBING,
    RULE_BLACKLISTED_PASSPORT,
    RULE_EXPIRED_ACCOUNT,
    RULE_EXPIRED_PASSPORT,
    RULE_MULTI_CITY,
)
from cardsentry.session import stored

CASE = ["passport", "event_type"]
#: The date of an owner identity that each document rule compares with the transaction.
RULE_DATES = {
    RULE_BLACKLISTED_PASSPORT: "listed_on",
    RULE_EXPIRED_PASSPORT: "min_passport_valid_to",
    RULE_EXPIRED_ACCOUNT: "min_account_valid_to",
}


def _rule_dates(hits: DataFrame, identities: DataFrame) -> DataFrame:
    """The listing or expiry date behind each hit of a document rule, the earliest of several."""
    date = reduce(
        lambda other, rule: F.when(F.col("event_type") == rule, F.col(RULE_DATES[rule])).otherwise(other),
        RULE_DATES, F.lit(None).cast("date"),
    )
    owners = identities.withColumnRenamed("card_num", "of_card")
    same = (F.col("card_num") == F.col("of_card")) & F.col("passport").eqNullSafe(F.col("passport_num"))
    return hits.where(F.col("event_type").isin(*RULE_DATES)).join(owners, same).groupBy(
        F.col("trans_id").alias("of_hit"), F.col("event_type").alias("of_type"), F.col("passport").alias("of_passport")
    ).agg(F.min(date).alias("rule_date"))


def _with_ids_of(found: DataFrame, fact: DataFrame) -> DataFrame:
    """The rows of ``fact`` that a join with ``found`` may need, so that the others stay where they lie."""
    return possible_matches(fact, ["trans_id"], found.select("trans_id"))


def case_evidence(
    fact: DataFrame, hits: DataFrame, identities: DataFrame, chains: DataFrame, city_set: DataFrame
) -> DataFrame:
    """One row per case, transaction and role.

    A case is a passport and rule with the latest of ``hits``, which has the role ``hit``.
    For ``multi_city`` the card's other transactions of that clock hour are ``same_hour``.  For
    ``amount_probing``, each of ``chains`` that the hit ends gives the rejections it starts with
    (``anchor``) and the smaller attempts after them (``follower``).

    Pass the inputs stored.  Every step joins on transaction or card, so a NULL passport is a
    case like any other.
    """
    found = stored(latest_hit_per_pair(hits).select(*CASE, "trans_id"), "latest-hits")
    latest = stored(found.join(_with_ids_of(found, fact), "trans_id"), "cases")
    hit = latest.select(*CASE, "trans_id", F.lit("hit").alias("role"))

    cases = latest.select(*CASE, F.col("trans_id").alias("hit_id"), "card_num", F.col("trans_date").alias("hit_time"))
    rows = fact.select("trans_id", "card_num", "trans_date", "oper_result")
    in_hour = cases.where(F.col("event_type") == RULE_MULTI_CITY).withColumn("hour", hour_start("hit_time"))
    of_hours = possible_matches(
        rows.withColumn("hour", hour_start("trans_date")), ["card_num", "hour"], in_hour.select("card_num", "hour")
    )
    same_hour = in_hour.join(of_hours, ["card_num", "hour"]).where(
        "trans_id <> hit_id"
    ).select(*CASE, "trans_id", F.lit("same_hour").alias("role"))

    ended = stored(cases.where(F.col("event_type") == RULE_AMOUNT_PROBING).join(
        chains.select("card_num", "start_time"), "card_num"
    ).where(
        (F.col("start_time") < F.col("hit_time"))
        & (F.col("start_time") >= F.col("hit_time") - F.expr(f"INTERVAL {WINDOW_MINUTES} MINUTES"))
    ).select(*CASE, "card_num", "start_time"), "ended-chains")
    starts = ended.select("card_num", F.col("start_time").alias("trans_date")).distinct()
    key = ["card_num", "trans_date"]
    rejected = possible_matches(fact.where(F.col("oper_result") == RESULT_REJECT), key, starts)
    anchors = stored(rejected.join(starts, key, "left_semi"), "case-anchors")
    anchor = ended.join(
        anchors.select("card_num", F.col("trans_date").alias("start_time"), "trans_id"), ["card_num", "start_time"]
    ).select(*CASE, "trans_id", F.lit("anchor").alias("role"))
    followers = probing_pairs(fact, WINDOW_MINUTES, anchors).select("card_num", "start_time", F.col("f_id").alias("trans_id"))
    follower = ended.join(followers, ["card_num", "start_time"]).select(
        *CASE, "trans_id", F.lit("follower").alias("role")
    )

    roles = stored(reduce(DataFrame.unionByName, [hit, same_hour, anchor, follower]).distinct(), "case-roles")
    dates = _rule_dates(latest, identities)
    of_hit = (
        (F.col("role") == "hit") & (F.col("trans_id") == F.col("of_hit"))
        & (F.col("event_type") == F.col("of_type")) & F.col("passport").eqNullSafe(F.col("of_passport"))
    )
    cities = city_set.select(F.col("terminal_id").alias("terminal"), "cities")
    return roles.join(_with_ids_of(roles, fact), "trans_id").join(cities, "terminal", "left").join(dates, of_hit, "left").select(
        *CASE, "trans_id", "role", "trans_date", "card_num", "amt", "oper_result", "terminal", "cities", "rule_date"
    )
