"""Who owns a card: the card → account → holder chain.

Master tables have no declared keys and may repeat rows, so each is first
reduced to the distinct columns the chain needs.  The chain table is
dimension-sized; joining it to the fact is one equi-join on ``card_num``,
which adaptive execution broadcasts when it is small and splits when a card
is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import full_name

OWNER_COLUMNS = [
    "trans_id", "trans_date", "card_num", "account", "client_id", "passport_num", "fio",
    "phone", "passport_valid_to", "account_valid_to",
]


def owner_chains(cards: DataFrame, accounts: DataFrame, card_holders: DataFrame) -> DataFrame:
    """Distinct full chains card → account → holder, with the holder's formatted name.

    Joins are exact text equality; a NULL never matches.  Each output row is
    a distinct combination, because every side is distinct on the columns it
    contributes.
    """
    c = cards.where(F.col("card_num").isNotNull() & F.col("account").isNotNull()).select(
        "card_num", "account"
    ).distinct()
    a = accounts.where(F.col("account").isNotNull() & F.col("client").isNotNull()).select(
        "account", F.col("valid_to").alias("account_valid_to"), "client"
    ).distinct()
    h = card_holders.where(F.col("client_id").isNotNull()).select(
        "client_id",
        "passport_num",
        full_name("last_name", "first_name", "patronymic").alias("fio"),
        "phone",
        "passport_valid_to",
    ).distinct()
    return (
        c.join(a, "account")
        .join(h, F.col("client") == F.col("client_id"))
        .select(
            "card_num", "account", "client_id", "passport_num", "fio", "phone",
            "passport_valid_to", "account_valid_to",
        )
    )


def transaction_owners(fact: DataFrame, chains: DataFrame) -> DataFrame:
    """Every loaded transaction with each full ownership chain of its card.

    Transactions without a chain drop out; one matching several chains gives
    one row per chain.  Transaction ids are unique in the fact, so rows are
    distinct without a final de-duplication.
    """
    return (
        fact.select("trans_id", "trans_date", "card_num")
        .join(chains, "card_num")
        .select(*OWNER_COLUMNS)
    )


def owner_identities(chains: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """Per card and reported identity (passport, name, phone): the facts the rules test.

    ``min_passport_valid_to`` and ``min_account_valid_to`` are the earliest
    non-NULL validity ends over the card's chains with that identity, so a
    transaction after either is a hit for some chain.  ``listed_on`` is the
    passport's blacklist date when a listing is given.
    """
    ids = chains.groupBy("card_num", "passport_num", "fio", "phone").agg(
        F.min("passport_valid_to").alias("min_passport_valid_to"),
        F.min("account_valid_to").alias("min_account_valid_to"),
    )
    if listing is None:
        return ids.withColumn("listed_on", F.lit(None).cast("date"))
    return ids.join(
        listing.select(F.col("passport").alias("passport_num"), "listed_on"),
        "passport_num",
        "left",
    )
