"""The five fraud rules and the fraud report.

Every rule returns *hits* ``(trans_id, event_dt, passport, fio, phone,
event_type)``, one row per distinct hit.  Rules first find the matching
transactions on narrow columns and attach the owner identity last, so the
wide join only touches rows that already qualify, except for the three
document rules, which are decided by the identity itself and share one join
and one pass over the fact.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cardsentry.functions.columns import epoch_micros, hour_start, midnight, ts_literal
from cardsentry.schemas import (
    HIT_COLUMNS,
    REPORT_COLUMNS,
    RULE_BLACKLISTED_PASSPORT,
    RULE_EXPIRED_ACCOUNT,
    RULE_EXPIRED_PASSPORT,
    RULE_LABELS_RU,
    RULE_MULTI_CITY,
)
from cardsentry.session import stored

DOCUMENT_RULES = (RULE_BLACKLISTED_PASSPORT, RULE_EXPIRED_PASSPORT, RULE_EXPIRED_ACCOUNT)


def _document_conditions() -> dict[str, Column]:
    ts = F.col("trans_date")
    return {
        # Listed on or before the day of use: from the listing date's midnight on.
        RULE_BLACKLISTED_PASSPORT: ts >= midnight("listed_on"),
        # Expired: strictly after the validity date's midnight; NULL never expires.
        RULE_EXPIRED_PASSPORT: ts > midnight("min_passport_valid_to"),
        RULE_EXPIRED_ACCOUNT: ts > midnight("min_account_valid_to"),
    }


def _attach_identity(tx: DataFrame, identities: DataFrame, rule: str | Column) -> DataFrame:
    label = F.lit(rule) if isinstance(rule, str) else rule
    return (
        tx.select("trans_id", "trans_date", "card_num")
        .join(identities.select("card_num", "passport_num", "fio", "phone"), "card_num")
        .select(
            "trans_id",
            F.col("trans_date").alias("event_dt"),
            F.col("passport_num").alias("passport"),
            "fio",
            "phone",
            label.alias("event_type"),
        )
    )


def document_rule_hits(
    fact: DataFrame, identities: DataFrame, rules: tuple[str, ...] = DOCUMENT_RULES
) -> DataFrame:
    """Hits of the blacklist, expired-passport and expired-account rules in one pass.

    ``identities`` is :func:`cardsentry.operators.owners.owner_identities`
    with a listing.  The fact is joined once; each joined row yields one hit
    per rule it breaks.  An identity column ``__done_<rule>`` set to true
    skips that rule for the identity (its pair is already reported).
    """
    conds = _document_conditions()
    flags = set(identities.columns)
    for r in rules:
        done = f"__done_{r}"
        if done in flags:
            conds[r] = conds[r] & ~F.col(done)
    labels = F.array_compact(F.array(*[F.when(conds[r], F.lit(r)) for r in rules]))
    joined = fact.select("trans_id", "trans_date", "card_num").join(identities, "card_num")
    any_rule = reduce(lambda a, b: a | b, [F.coalesce(conds[r], F.lit(False)) for r in rules])
    return joined.where(any_rule).select(
        "trans_id",
        F.col("trans_date").alias("event_dt"),
        F.col("passport_num").alias("passport"),
        "fio",
        "phone",
        F.explode(labels).alias("event_type"),
    )


def fraud_blacklisted_passport(fact: DataFrame, identities: DataFrame) -> DataFrame:
    """Transactions made while the owner's passport was already blacklisted."""
    return document_rule_hits(fact, identities, (RULE_BLACKLISTED_PASSPORT,))


def fraud_expired_passport(fact: DataFrame, identities: DataFrame) -> DataFrame:
    """Transactions made after the owner's passport had expired."""
    return document_rule_hits(fact, identities, (RULE_EXPIRED_PASSPORT,))


def fraud_expired_account(fact: DataFrame, identities: DataFrame) -> DataFrame:
    """Transactions made after the card's account contract had ended."""
    return document_rule_hits(fact, identities, (RULE_EXPIRED_ACCOUNT,))


def terminal_cities(terminal_rows: DataFrame) -> DataFrame:
    """Distinct (terminal, city) pairs ever listed, for any rows with ``terminal_id`` and ``terminal_city``."""
    return (
        terminal_rows.where(F.col("terminal_id").isNotNull() & F.col("terminal_city").isNotNull())
        .select("terminal_id", "terminal_city")
        .distinct()
    )


def multi_city_hours(fact: DataFrame, cities: DataFrame) -> DataFrame:
    """Card and clock hour pairs whose transactions touched terminals of more than one city.

    A terminal brings every city it was ever listed in, whenever the
    transaction happened, so one transaction on a terminal that moved city
    is enough.
    """
    return (
        _cities_by_hour(fact, cities)
        .agg(F.count_distinct("terminal_city").alias("city_count"))
        .where(F.col("city_count") > 1)
    )


def hours_in_several_cities(fact: DataFrame, cities: DataFrame) -> DataFrame:
    """The hours of :func:`multi_city_hours` without their number of cities, found in one pass."""
    # Numbers, unlike text, are compared without sorting all rows.  Stored, as each city must keep its own.
    numbers = stored(
        cities.select("terminal_city").distinct().withColumn("city", F.monotonically_increasing_id()), "city-numbers"
    )
    # Stored too, as Spark then knows how few they are and joins the fact where it lies.
    numbered = stored(cities.join(numbers, "terminal_city").select("terminal_id", "city"), "numbered-cities")
    return _cities_by_hour(fact, numbered).agg(F.min("city").alias("a"), F.max("city").alias("b")).where("a <> b").drop("a", "b")


def _cities_by_hour(fact: DataFrame, cities: DataFrame) -> GroupedData:
    tx = fact.where(F.col("card_num").isNotNull()).select(
        "card_num", hour_start("trans_date").alias("hour_start"), "terminal"
    )
    return tx.join(cities, tx["terminal"] == cities["terminal_id"]).groupBy("card_num", "hour_start")


def fraud_multi_city(fact: DataFrame, hours: DataFrame, identities: DataFrame) -> DataFrame:
    """Every transaction of a card in a flagged clock hour, unknown terminals included."""
    tx = fact.where(F.col("card_num").isNotNull()).withColumn(
        "hour_start", hour_start("trans_date")
    )
    flagged = tx.join(hours.select("card_num", "hour_start"), ["card_num", "hour_start"], "left_semi")
    return _attach_identity(flagged, identities, RULE_MULTI_CITY)


def attach_identity(tx: DataFrame, identities: DataFrame, rule: str) -> DataFrame:
    """Hits for the given transactions (``trans_id, trans_date, card_num``) under one rule label."""
    return _attach_identity(tx, identities, rule)


def union_hits(hits: list[DataFrame]) -> DataFrame:
    """All rules' hits in one labelled set, every row kept."""
    return reduce(DataFrame.unionByName, [h.select(*HIT_COLUMNS) for h in hits])


def latest_hit_per_pair(hits: DataFrame) -> DataFrame:
    """Per (passport, event_type), the hit with the latest time, ties to the smallest id.

    One hash aggregation: the minimum of ``(-time, trans_id, ...)`` picks the
    winner, and partial aggregation before the shuffle keeps a hot passport,
    or the NULL passport group, from landing whole in one task.
    """
    best = F.min(
        F.struct(
            (-epoch_micros("event_dt")).alias("k"),
            F.col("trans_id").alias("trans_id"),
            F.col("event_dt").alias("event_dt"),
            F.col("fio").alias("fio"),
            F.col("phone").alias("phone"),
        )
    )
    return (
        hits.groupBy("passport", "event_type")
        .agg(best.alias("best"))
        .select(
            F.col("best.event_dt").alias("event_dt"),
            "passport",
            F.col("best.fio").alias("fio"),
            F.col("best.phone").alias("phone"),
            "event_type",
            F.col("best.trans_id").alias("trans_id"),
        )
    )


def new_report_rows(
    hits: DataFrame, report: DataFrame | None, report_dt: dt.datetime | dt.date
) -> DataFrame:
    """Report rows to append: the latest hit of every pair not reported yet.

    An existing report row keeps its pair out, NULL passports compared equal.
    """
    rows = latest_hit_per_pair(hits).withColumn("report_dt", ts_literal(report_dt))
    if report is not None:
        seen = report.select(
            F.col("passport").alias("r_passport"), F.col("event_type").alias("r_event_type")
        )
        rows = rows.join(
            seen,
            rows["passport"].eqNullSafe(seen["r_passport"])
            & (rows["event_type"] == seen["r_event_type"]),
            "left_anti",
        )
    return rows.select(*REPORT_COLUMNS)


def labelled_report(report: DataFrame) -> DataFrame:
    """The report with each rule's original Russian label in ``event_type``.

    The labels are the ones the bank's analysts read in the report; a rule
    name without a label is kept as it is.
    """
    labels = F.create_map(*[F.lit(x) for pair in RULE_LABELS_RU.items() for x in pair])
    return report.withColumn(
        "event_type", F.coalesce(F.element_at(labels, F.col("event_type")), F.col("event_type"))
    ).select(*REPORT_COLUMNS)
