"""Boundary cases of the document, multi-city and report rules on hand-built rows."""

from __future__ import annotations

import datetime as dt
import decimal

from cardsentry.operators import facts, fraud
from cardsentry.operators.batches import batch_completeness
from cardsentry.operators.facts import blacklist_listing, load_transactions
from cardsentry.operators.owners import owner_chains, owner_identities, transaction_owners
from cardsentry.operators.staging import stage_transactions
from cardsentry.plans import evaluation
from cardsentry.schemas import (
    ACCOUNTS,
    CARD_HOLDERS,
    CARDS,
    FACT_TRANSACTIONS,
    FEED_FILES,
    HITS,
    REPORT,
    TXN_FEED,
)
from tests.helpers import ts

D = dt.date


def _master(spark, pvt=None, avt=None, patronymic="Petrovich"):
    # Made-up holder for the test.
    cards = spark.createDataFrame([("1111", "A1", D(2020, 1, 1), None)], CARDS)
    accounts = spark.createDataFrame([("A1", avt, "C1", D(2020, 1, 1), None)], ACCOUNTS)
    holders = spark.createDataFrame(
        [("C1", "Ivanov", "Ivan", patronymic, D(1980, 1, 1), "0000 000001", pvt, "+7 000", D(2020, 1, 1), None)],
        CARD_HOLDERS,
    )
    return owner_chains(cards, accounts, holders)


def _fact(spark, rows):
    """rows: (trans_id, 'YYYY-MM-DD HH:MM:SS', card, terminal)."""
    return spark.createDataFrame(
        [(i, ts(t), c, "PAYMENT", decimal.Decimal("10.00"), "SUCCESS", term, D(2021, 3, 2))
         for i, t, c, term in rows],
        FACT_TRANSACTIONS,
    )


def _ids(df):
    return sorted(r["trans_id"] for r in df.collect())


def test_blacklist_listed_from_midnight(spark):
    chains = _master(spark)
    bl = spark.createDataFrame([(D(2021, 3, 2), "0000 000001", D(2021, 3, 2))], "batch_date date, passport string, entry_date date")
    ids = owner_identities(chains, blacklist_listing(bl))
    fact = _fact(spark, [("t1", "2021-03-01 23:59:59", "1111", "T"), ("t2", "2021-03-02 00:00:00", "1111", "T")])
    assert _ids(fraud.fraud_blacklisted_passport(fact, ids)) == ["t2"]


def test_blacklist_earliest_delivered_date_counts(spark):
    chains = _master(spark)
    bl = spark.createDataFrame(
        [(D(2021, 3, 3), "0000 000001", D(2021, 3, 3)), (D(2021, 3, 4), "0000 000001", D(2021, 3, 1))],
        "batch_date date, passport string, entry_date date",
    )
    ids = owner_identities(chains, blacklist_listing(bl))
    fact = _fact(spark, [("t1", "2021-03-01 12:00:00", "1111", "T")])
    assert _ids(fraud.fraud_blacklisted_passport(fact, ids)) == ["t1"]


def test_expiry_is_strictly_after_midnight(spark):
    fact = _fact(spark, [("t1", "2021-03-02 00:00:00", "1111", "T"), ("t2", "2021-03-02 00:00:01", "1111", "T")])
    ids = owner_identities(_master(spark, pvt=D(2021, 3, 2), avt=D(2021, 3, 2)))
    assert _ids(fraud.fraud_expired_passport(fact, ids)) == ["t2"]
    assert _ids(fraud.fraud_expired_account(fact, ids)) == ["t2"]


def test_null_validity_never_expires(spark):
    fact = _fact(spark, [("t1", "2030-01-01 00:00:00", "1111", "T")])
    ids = owner_identities(_master(spark))
    assert _ids(fraud.fraud_expired_passport(fact, ids)) == []
    assert _ids(fraud.fraud_expired_account(fact, ids)) == []


def test_unknown_card_drops_out(spark):
    fact = _fact(spark, [("t1", "2030-01-01 00:00:00", "9999", "T")])
    ids = owner_identities(_master(spark, pvt=D(2021, 1, 1)))
    assert _ids(fraud.fraud_expired_passport(fact, ids)) == []


def test_full_name_keeps_both_spaces(spark):
    fact = _fact(spark, [("t1", "2021-03-01 10:00:00", "1111", "T")])
    rows = transaction_owners(fact, _master(spark, patronymic=None)).collect()
    assert [r["fio"] for r in rows] == ["Ivanov Ivan "]


def _cities(spark, pairs):
    return spark.createDataFrame(pairs, "terminal_id string, terminal_city string")


def test_multi_city_within_clock_hour(spark):
    ids = owner_identities(_master(spark))
    cities = _cities(spark, [("T1", "Alpha"), ("T2", "Beta")])
    inside = _fact(spark, [("a", "2021-03-01 10:01:00", "1111", "T1"), ("b", "2021-03-01 10:59:00", "1111", "T2")])
    hours = fraud.multi_city_hours(inside, cities)
    assert _ids(fraud.fraud_multi_city(inside, hours, ids)) == ["a", "b"]
    across = _fact(spark, [("a", "2021-03-01 10:59:00", "1111", "T1"), ("b", "2021-03-01 11:01:00", "1111", "T2")])
    assert _ids(fraud.fraud_multi_city(across, fraud.multi_city_hours(across, cities), ids)) == []


def test_terminal_that_moved_city_flags_one_transaction(spark):
    ids = owner_identities(_master(spark))
    cities = _cities(spark, [("T1", "Alpha"), ("T1", "Alpha "), ("T9", "Gamma")])
    fact = _fact(spark, [("a", "2021-03-01 10:01:00", "1111", "T1"), ("u", "2021-03-01 10:30:00", "1111", "UNKNOWN")])
    hours = fraud.multi_city_hours(fact, cities)
    assert [r["city_count"] for r in hours.collect()] == [2]
    assert _ids(fraud.fraud_multi_city(fact, hours, ids)) == ["a", "u"]


def _hit(trans_id, when):
    return (trans_id, ts(when), "P1", "F", "+7", "expired_passport")


def test_report_keeps_first_runs_pair(spark):
    hit = _hit
    day1 = spark.createDataFrame([hit("t1", "2021-03-01 10:00:00")], HITS)
    first = fraud.new_report_rows(day1, spark.createDataFrame([], REPORT), D(2021, 3, 2))
    report = first.collect()
    assert len(report) == 1
    day2 = spark.createDataFrame([hit("t1", "2021-03-01 10:00:00"), hit("t2", "2021-03-02 10:00:00")], HITS)
    again = fraud.new_report_rows(day2, spark.createDataFrame(report, REPORT), D(2021, 3, 3))
    assert again.count() == 0


def test_report_null_passport_pair_is_reported_once(spark):
    hits = spark.createDataFrame(
        [("t1", ts("2021-03-01 10:00:00"), None, "F", "+7", "multi_city"),
         ("t2", ts("2021-03-01 11:00:00"), None, "G", "+8", "multi_city")],
        HITS,
    )
    rows = fraud.new_report_rows(hits, None, D(2021, 3, 2)).collect()
    assert [(r["fio"], r["passport"]) for r in rows] == [("G", None)]
    assert fraud.new_report_rows(hits, spark.createDataFrame(rows, REPORT), D(2021, 3, 2)).count() == 0


def test_latest_hit_ties_go_to_smallest_id(spark):
    hits = spark.createDataFrame(
        [("t9", ts("2021-03-01 10:00:00"), "P", "Nine", "+9", "multi_city"),
         ("t1", ts("2021-03-01 10:00:00"), "P", "One", "+1", "multi_city")],
        HITS,
    )
    assert [r["fio"] for r in fraud.new_report_rows(hits, None, D(2021, 3, 2)).collect()] == ["One"]


def test_first_delivery_wins_and_conflicts_stay_out(spark):
    feed = spark.createDataFrame(
        [
            ("1", "2021-03-01 10:00:00", "10,00", "c", "PAYMENT", "SUCCESS", "T", "transactions_01032021_00000.txt"),
            ("1", "2021-03-01 10:00:00", "99,00", "c", "PAYMENT", "SUCCESS", "T", "transactions_02032021_00000.txt"),
            ("2", "2021-03-01 10:00:00", "10,00", "c", "PAYMENT", "SUCCESS", "T", "transactions_01032021_00000.txt"),
            ("2", "2021-03-01 10:00:00", "11,00", "c", "PAYMENT", "SUCCESS", "T", "transactions_01032021_00001.txt"),
            ("2", "2021-03-01 10:00:00", "10,00", "c", "PAYMENT", "SUCCESS", "T", "transactions_02032021_00000.txt"),
            ("3", "2021-02-30 10:00:00", "10,00", "c", "PAYMENT", "SUCCESS", "T", "transactions_01032021_00000.txt"),
            ("4", "2021-03-01 10:00:00", "1.046,40", "c", "PAYMENT", "SUCCESS", "T", "transactions_01032021_00000.txt"),
            ("", "2021-03-01 10:00:00", "10", "c", "PAYMENT", "SUCCESS", "T", "transactions_01032021_00000.txt"),
        ],
        TXN_FEED,
    )
    staged = stage_transactions(feed)
    reasons = sorted((r["transaction_id"], r["reject_reason"]) for r in staged.where("reject_reason IS NOT NULL").collect())
    assert reasons == [("", "missing_id"), ("3", "bad_date"), ("4", "bad_amount")]
    loaded = {r["trans_id"]: r["amt"] for r in load_transactions(staged).collect()}
    assert loaded == {"1": decimal.Decimal("10.00")}


def test_load_compares_only_rows_of_repeated_ids(spark, monkeypatch):
    compared, versions = [], facts.transaction_versions
    monkeypatch.setattr(facts, "transaction_versions", lambda rows: compared.append(rows.count()) or versions(rows))
    name = "transactions_01032021_00000.txt"
    rows = [(str(i), "2021-03-01 10:00:00", "5", "c", "PAYMENT", "SUCCESS", "T", name) for i in range(2_000)]
    undated = ("u", "2021-03-01 10:00:00", "5", None, None, None, None, "other.txt")
    conflict = (*rows[1][:2], "6", *rows[1][3:])
    once_valid = (rows[2][0], "no time", *rows[2][2:])
    staged = stage_transactions(spark.createDataFrame([*rows, rows[0], conflict, once_valid, undated], TXN_FEED))
    loaded = [r["trans_id"] for r in load_transactions(staged).collect()]
    assert sorted(loaded) == sorted({*(r[0] for r in rows), "u"} - {"1"})
    assert 5 <= compared[0] < 50


def test_missing_feed_makes_date_incomplete(spark):
    listing = spark.createDataFrame(
        [
            ("transactions_01032021_00000.txt", 10, ts("2021-03-01 21:00:00")),
            ("terminals_01032021_00000.xlsx", 10, ts("2021-03-01 21:00:00")),
            ("passport_blacklist_01032021_00000.xlsx", 10, ts("2021-03-01 21:00:00")),
            ("transactions_02032021_00000.txt", 10, ts("2021-03-02 21:00:00")),
            ("terminals_02032021_00000.xlsx", 10, ts("2021-03-02 21:00:00")),
            ("passport_blacklist_02032021_00000.xlsx", 0, ts("2021-03-02 21:00:00")),
            ("terminals_31022021_00000.xlsx", 10, ts("2021-03-02 21:00:00")),
            ("notes.txt", 10, ts("2021-03-02 21:00:00")),
        ],
        FEED_FILES,
    )
    got = {r["batch_date"]: (r["missing_feeds"], r["complete"]) for r in batch_completeness(listing).collect()}
    assert got == {D(2021, 3, 1): ([], True), D(2021, 3, 2): (["passport_blacklist"], False)}


def test_labelled_report_maps_every_rule_and_keeps_unknown_names(spark):
    from cardsentry.schemas import REPORT, RULE_LABELS_RU, RULES

    when = ts("2021-03-02 10:00:00")
    # Made-up report rows: one per rule, one with a NULL passport, one rule name without a label.
    rows = [(when, f"p{i}", "A B C", "+7", rule, when) for i, rule in enumerate(RULES)]
    rows += [(when, None, None, None, RULES[0], when), (when, "p9", "X", "+7", "some_other_rule", when)]
    got = fraud.labelled_report(spark.createDataFrame(rows, REPORT)).collect()
    assert [r["event_type"] for r in got] == [
        *[RULE_LABELS_RU[r] for r in RULES], RULE_LABELS_RU[RULES[0]], "some_other_rule",
    ]
    assert [r["passport"] for r in got] == [*[f"p{i}" for i in range(len(RULES))], None, "p9"]


def many_cards(spark, cards: int):
    """A made-up purchase on each of many cards."""
    rows = [(str(i), ts("2021-03-02 10:00:00"), f"c{i}", "PAYMENT", decimal.Decimal(5), "SUCCESS", "T", D(2021, 3, 2)) for i in range(cards)]
    return spark.createDataFrame(rows, FACT_TRANSACTIONS)


IDENTITIES = (
    "card_num string, passport_num string, fio string, phone string, "
    "min_passport_valid_to date, min_account_valid_to date, listed_on date"
)


def test_document_rules_join_only_transactions_of_exposed_owners(spark, monkeypatch):
    joined, find = [], evaluation.document_rule_hits
    monkeypatch.setattr(evaluation, "document_rule_hits", lambda fact, ids: joined.append(fact.count()) or find(fact, ids))
    owners = [("c7", "p", "A", "+7", D(2021, 3, 1), None, None), ("c8", "q", "B", "+7", D(2031, 3, 1), None, None)]
    hits = evaluation.document_hits(many_cards(spark, 2_000), spark.createDataFrame(owners, IDENTITIES)).collect()
    assert [(h["trans_id"], h["event_type"]) for h in hits] == [("7", "expired_passport")]
    assert joined[0] < 20
