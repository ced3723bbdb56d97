"""The pseudonymised release and the early warning of amount probing."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

from pyspark.sql import functions as F

from cardsentry.operators import early_warning, facts, fraud
from cardsentry.operators.owners import owner_chains, owner_identities
from cardsentry.operators.release import as_table, pseudonymised, token
from cardsentry.operators.staging import stage_blacklist
from cardsentry.plans.evaluation import rule_hits
from cardsentry.plans.queries import loaded_transactions, raw
from cardsentry.schemas import ACCOUNTS, BLACKLIST_FEED, CARD_HOLDERS, CARDS, FACT_TRANSACTIONS
from cardsentry.session import stored


def test_tokens_are_keyed_hashes(spark):
    numbers = ["4000 1", "4000 1 ", "ж", "", None]  # made up
    rows = spark.createDataFrame([(n,) for n in numbers], "n string")
    for key in (b"k", b"long" * 40):
        got = [r[0] for r in rows.select(token(F.col("n"), "card", key)).collect()]
        assert got == [n if n is None else hmac.digest(key, f"card:{n}".encode(), hashlib.sha256).hex() for n in numbers]


def test_the_rules_find_the_same_in_a_release(spark, odd_folder):
    t = raw(spark, odd_folder)
    tables = {
        "fact": (stored(loaded_transactions(t), "fact"), FACT_TRANSACTIONS), "cards": (t.cards, CARDS),
        "accounts": (t.accounts, ACCOUNTS), "holders": (t.card_holders, CARD_HOLDERS), "listed": (t.blacklist_feed, BLACKLIST_FEED),
    }
    released = {name: (stored(pseudonymised(df, b"made up"), name), schema) for name, (df, schema) in tables.items()}
    assert released["fact"][0].columns == ["trans_id", "trans_date", "card_token", *FACT_TRANSACTIONS.fieldNames()[3:]]
    assert released["holders"][0].columns == ["client_token", "passport_token", "passport_valid_to", "create_dt", "update_dt"]

    def hits(tables):
        by_name = {name: as_table(df, schema) if df.columns != schema.fieldNames() else df for name, (df, schema) in tables.items()}
        chains = owner_chains(by_name["cards"], by_name["accounts"], by_name["holders"])
        identities = owner_identities(chains, facts.blacklist_listing(stage_blacklist(by_name["listed"])))
        found = rule_hits(by_name["fact"], identities, fraud.terminal_cities(t.terminal_snapshots))
        return {tuple(r) for r in found.select("trans_id", "event_type").distinct().collect()}

    expected = hits(tables)
    assert expected and hits(released) == expected


SINCE = dt.datetime(2021, 3, 8)


def activity():
    """Made-up cards with two payments a day; on every tenth a probing sequence is tried each day."""
    rows = []
    for card in range(60):
        for day in range(1, 11):
            start = dt.datetime(2021, 3, day, card % 24)
            rows += [(start, card, 50.0, "SUCCESS"), (start + dt.timedelta(minutes=90), card, 20.0, "REJECT" if card % 7 == 0 else "SUCCESS")]
            if card % 10 == 0:
                tries = [(900.0, "REJECT"), (700.0, "REJECT"), (500.0, "REJECT"), (300.0, "REJECT"), (100.0, "SUCCESS")]
                rows += [(start + dt.timedelta(minutes=200 + 2 * i), card, *x) for i, x in enumerate(tries)]
    return [(f"t{i}", at, f"c{card}", amt, result) for i, (at, card, amt, result) in enumerate(rows)]


def test_warnings_come_before_probing_succeeds(spark):
    rows = activity()
    fact = spark.createDataFrame(rows, "trans_id string, trans_date timestamp_ntz, card_num string, amt double, oper_result string")
    fact = fact.withColumn("amt", F.col("amt").cast("decimal(18,2)"))
    model = stored(early_warning.learn_risks(fact, SINCE), "model")
    assert model.agg(F.sum("positives")).first()[0] == 6 * 7 * 4
    assert model.exceptAll(early_warning.learn_risks(fact.where(F.col("trans_date") < SINCE), SINCE)).isEmpty()
    risks = {r["trans_id"]: r["risk"] for r in early_warning.score_risks(fact, model, SINCE).collect()}
    assert set(risks) == {r[0] for r in rows if r[1] >= SINCE}
    tried = [risks[r[0]] for r in rows if r[1] >= SINCE and r[3] in (700.0, 500.0, 300.0)]
    others = [risks[r[0]] for r in rows if r[1] >= SINCE and r[3] in (50.0, 20.0)]
    assert min(tried) > max(others) >= min(others) >= 0 and max(tried) <= 1
    # What follows a transaction doesn't change its risk.
    until = SINCE + dt.timedelta(days=1, hours=3, minutes=24)
    earlier = early_warning.score_risks(fact.where(F.col("trans_date") <= until), model, SINCE).collect()
    assert earlier and all(risks[r["trans_id"]] == r["risk"] for r in earlier)


def test_without_a_past_all_risks_are_equal(spark):
    fact = spark.createDataFrame([("a", SINCE, "c", 1, "REJECT"), ("b", SINCE, None, 1, None)], "trans_id string, trans_date timestamp_ntz, card_num string, amt int, oper_result string")
    model = early_warning.learn_risks(fact, SINCE)
    assert [tuple(r) for r in early_warning.score_risks(fact, model, SINCE).collect()] == [("a", SINCE, "c", 0.0)]
