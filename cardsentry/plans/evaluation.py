"""One evaluation of all five fraud rules over a transaction fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import hour_start, midnight, ts_literal
from cardsentry.operators.fraud import (
    DOCUMENT_RULES,
    attach_identity,
    document_rule_hits,
    fraud_multi_city,
    hours_in_several_cities,
    union_hits,
)
from cardsentry.operators.probing import probing_chains, probing_hit_transactions
from cardsentry.operators.relational import possible_matches
from cardsentry.schemas import RULE_AMOUNT_PROBING, RULE_MULTI_CITY, RULES
from cardsentry.session import run_together, stored


def rule_hits(
    fact: DataFrame,
    identities: DataFrame,
    cities: DataFrame,
    reported: DataFrame | None = None,
) -> DataFrame:
    """Hits of every rule from the fact, the owner identities and the terminal cities.

    The fact feeds six branches (one per rule side); pass a stored table, not
    a long derivation, so that it is read rather than recomputed per branch.

    With ``reported`` (rows with ``passport`` and ``event_type``), pairs
    already in the report are skipped early: an identity drops out of a
    rule once its passport is reported for it, and so does what the rule
    finds on cards with no identity left.  Every rule is decided per card,
    so the hits of pairs not yet reported stay exactly the same.
    """
    if reported is not None:
        identities = with_reported_flags(identities, reported)
    cities = stored(cities, "terminal-cities")
    return union_hits([document_hits(fact, identities), behaviour_hits(fact, identities, cities)])


def document_hits(fact: DataFrame, identities: DataFrame) -> DataFrame:
    """Hits of the rules that look at one transaction and its card's documents.

    Only identities that were listed or expired by the latest transaction can have one.
    They are few and stored, so that the fact is joined where it lies.
    """
    latest = fact.agg(F.max("trans_date")).first()[0]
    if latest is None:
        return document_rule_hits(fact, identities)
    exposed = F.lit(False)
    for ends in ("listed_on", "min_passport_valid_to", "min_account_valid_to"):
        exposed |= F.coalesce(midnight(ends) <= ts_literal(latest), F.lit(False))
    identities = stored(_open_for(identities, DOCUMENT_RULES).where(exposed), "exposed-identities")
    return document_rule_hits(possible_matches(fact, ["card_num"], identities.select("card_num")), identities)


def behaviour_hits(fact: DataFrame, identities: DataFrame, cities: DataFrame) -> DataFrame:
    """Hits of the rules that look at several transactions of a card within an hour.

    What the rules find, suspicious hours and chains, is small beside the fact.  It is stored
    and cut to cards with an identity left, before the fact is searched for the hits.
    """
    mc_ids = _open_for(identities, (RULE_MULTI_CITY,))
    pr_ids = _open_for(identities, (RULE_AMOUNT_PROBING,))
    hours, chains = run_together(
        lambda: stored(_on_cards_of(mc_ids, hours_in_several_cities(fact, cities)), "multi-city-hours"),
        lambda: stored(_on_cards_of(pr_ids, probing_chains(fact)), "probing-chains"),
    )
    # One pass finds what both rules may hit: probing succeeds in the hour of a chain's start or the next one.
    start = hour_start("start_time")
    of_chains = chains.select("card_num", F.explode(F.array(start, start + F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    near = hours.select("card_num", "hour_start").unionByName(of_chains)
    columns = ["trans_id", "trans_date", "card_num", "amt", "oper_result"]
    suspicious = stored(
        possible_matches(fact.select(*columns), ["card_num", hour_start("trans_date")], near), "suspicious-transactions"
    )
    probing = attach_identity(probing_hit_transactions(suspicious, chains), pr_ids, RULE_AMOUNT_PROBING)
    return union_hits([fraud_multi_city(suspicious, hours, mc_ids), probing])


def _done(rule: str) -> str:
    return f"__done_{rule}"


def with_reported_flags(identities: DataFrame, reported: DataFrame) -> DataFrame:
    """Identities with a flag for each rule that their passport is already reported for."""
    per_passport = reported.groupBy("passport").agg(
        *[F.max(F.col("event_type") == r).alias(_done(r)) for r in RULES]
    )
    joined = identities.join(
        per_passport, identities["passport_num"].eqNullSafe(per_passport["passport"]), "left"
    ).drop("passport")
    return joined.select(
        *identities.columns, *[F.coalesce(F.col(_done(r)), F.lit(False)).alias(_done(r)) for r in RULES]
    )


def _open_for(identities: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """Identities with at least one of ``rules`` not reported yet (all, without flags)."""
    if _done(rules[0]) not in identities.columns:
        return identities
    still_open = F.lit(False)
    for r in rules:
        still_open = still_open | ~F.col(_done(r))
    return identities.where(still_open)


def _on_cards_of(identities: DataFrame, found: DataFrame) -> DataFrame:
    return found.join(identities.select("card_num"), "card_num", "left_semi")


def hits_missing_from(hits: DataFrame, found: DataFrame, fact: DataFrame) -> DataFrame:
    """The hits whose transaction, passport and rule ``found`` lacks, NULL equal to NULL.

    ``fact`` gives the card number as delivered.
    """
    key = ["trans_id", "event_dt", "passport", "event_type"]
    missing = stored(hits.select(*key).subtract(found.select(*key)), "missing-hits")
    return missing.join(
        possible_matches(fact.select("trans_id", "card_num"), ["trans_id"], missing.select("trans_id")), "trans_id"
    ).select("trans_id", "event_dt", "card_num", "passport", "event_type")
