"""The evidence of a case, found without moving the transactions of others."""

from __future__ import annotations

import datetime as dt

from cardsentry.operators import evidence
from cardsentry.schemas import HITS
from tests.helpers import ts
from tests.test_rules import IDENTITIES, many_cards

D = dt.date


def test_evidence_looks_up_only_transactions_of_cases(spark, monkeypatch):
    kept, cut = [], evidence.possible_matches

    def counted(rows, key, wanted):
        found = cut(rows, key, wanted)
        kept.append(found.count())
        return found

    monkeypatch.setattr(evidence, "possible_matches", counted)
    fact = many_cards(spark, 2_000)
    hits = spark.createDataFrame([("7", ts("2021-03-02 10:00:00"), None, "A", "+7", "expired_passport")], HITS)
    owners = spark.createDataFrame([("c7", None, "A", "+7", D(2021, 3, 1), None, None)], IDENTITIES)
    chains = spark.createDataFrame([], "card_num string, start_time timestamp_ntz, chain_len long")
    cities = spark.createDataFrame([("T", ["X"])], "terminal_id string, cities array<string>")
    rows = evidence.case_evidence(fact, hits, owners, chains, cities).collect()
    assert [(r["trans_id"], r["role"], r["rule_date"]) for r in rows] == [("7", "hit", D(2021, 3, 1))]
    assert kept and max(kept) < 20
