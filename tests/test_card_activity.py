"""Spelling, history across days, and groups joined through others, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardsentry.operators.card_activity import transaction_features
from cardsentry.operators.linked_holders import linked_holder_groups
from cardsentry.plans import queries
from cardsentry.schemas import FACT_TRANSACTIONS
from tests.helpers import ts


def test_features_reach_across_midnight_and_ignore_the_same_second(spark):
    rows = [
        ("1", "2021-03-01 10:00:00", "5", "REJECT", "A"),
        ("2", "2021-03-02 10:00:00", "10", "SUCCESS", "A"),
        ("3", "2021-03-02 10:00:00", "20", "SUCCESS", "B"),
        ("4", "2021-03-02 10:00:01", "35", "SUCCESS", "B"),
        ("5", "2021-03-09 00:00:00", "7", None, None),
    ]
    fact = spark.createDataFrame(
        [(i, ts(t), "c", "PAYMENT", Decimal(a), r, term, dt.date(2021, 3, 2)) for i, t, a, r, term in rows],
        FACT_TRANSACTIONS,
    )
    got = {r.trans_id: tuple(r)[4:] for r in transaction_features(fact).collect()}
    assert got == {
        "1": (0, 0, 0, Decimal("0.00"), None, None, True),
        "2": (0, 1, 1, Decimal("5.00"), 86_400, 2.0, False),
        "3": (0, 1, 1, Decimal("5.00"), 86_400, 4.0, True),
        "4": (2, 2, 0, Decimal("30.00"), 1, 3.0, False),
        "5": (0, 0, 0, Decimal("0.00"), 568_799, 0.4, False),
    }


def test_features_find_first_uses_without_joining_the_transactions(spark):
    plan = transaction_features(spark.createDataFrame([], FACT_TRANSACTIONS).repartition(2))._jdf.queryExecution()
    # One join only, with the totals of earlier days.
    assert plan.analyzed().toString().count("Join ") == 1


def test_holders_joined_through_a_long_chain_form_one_group(spark):
    chain = [(f"h{i:02}", f"phone{i // 2}", f"pass{(i + 1) // 2}") for i in range(20)]
    others = [("x", "", None), ("y", "", None), (None, "phone3", "pass3"), ("x", "alone", "")]
    holders = spark.createDataFrame(chain + others + chain[:3], "client_id string, phone string, passport_num string")
    blacklist = spark.createDataFrame([("pass3",), ("none",)], "passport_num string")
    assert [tuple(r) for r in linked_holder_groups(holders, blacklist).collect()] == [
        ("h00", [c[0] for c in chain], ["h05", "h06"])
    ]


def test_numbers_with_other_spacing_are_missed_by_the_rules_alone(spark, tmp_path):
    # Made-up cards and passports: one card and one listing are written without spaces.
    tables = {
        "txn_feed": (
            [("1", "2021-03-02 10:00:00", "5", "11112222", "PAYMENT", "SUCCESS", "T", "transactions_02032021.txt"),
             ("2", "2021-03-02 10:00:00", "5", "3333 4444", "PAYMENT", "SUCCESS", "T", "transactions_02032021.txt")],
            "transaction_id string, transaction_date string, amount string, card_num string, "
            "oper_type string, oper_result string, terminal string, file_name string",
        ),
        "terminal_snapshots": (
            [("T", "POS", "X", "Y", "terminals_02032021.xlsx")],
            "terminal_id string, terminal_type string, terminal_city string, terminal_address string, file_name string",
        ),
        "blacklist_feed": (
            [(dt.date(2021, 3, 1), "12345678", "passport_blacklist_02032021.xlsx")],
            "entry_date date, passport string, file_name string",
        ),
        "cards": ([("1111 2222", "a1"), ("3333 4444", "a2")], "card_num string, account string"),
        "accounts": ([("a1", None, "h1"), ("a2", None, "h2")], "account string, valid_to date, client string"),
        "card_holders": (
            [("h1", "L", "F", None, "99 88", dt.date(2021, 1, 1), "1"), ("h2", "L", "F", None, "1234 5678", None, "2")],
            "client_id string, last_name string, first_name string, patronymic string, "
            "passport_num string, passport_valid_to date, phone string",
        ),
        "feed_files": ([], "file_name string, size_bytes long, modified_at timestamp_ntz"),
    }
    for name, (rows, schema) in tables.items():
        unused = {c: F.lit(None).cast("date") for c in ("create_dt", "update_dt", "date_of_birth")}
        spark.createDataFrame(rows, schema).withColumns(unused).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert queries.fraud_hits_all_rules(spark, str(tmp_path)).count() == 0
    missed = sorted(tuple(r) for r in queries.missed_fraud_hits(spark, str(tmp_path)).collect())
    assert missed == [
        ("1", ts("2021-03-02 10:00:00"), "11112222", "99 88", "expired_passport"),
        ("2", ts("2021-03-02 10:00:00"), "3333 4444", "1234 5678", "blacklisted_passport"),
    ]
