"""The warehouse without personal data, for analysts outside the bank.

Card, account, client and passport numbers become tokens: their HMAC-SHA256 under a secret
key.  Equal numbers of one kind get equal tokens, so joins and fraud rules find the same
rows, but without the key no list of possible numbers leads back from a token.  The key's
padded forms stand in the query plan, so plans and event logs of the release stay inside.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The columns that hold numbers of persons, and the released column with their tokens.
TOKENS = {
    "card_num": "card_token",
    "account": "account_token",
    "client": "client_token",
    "client_id": "client_token",
    "passport": "passport_token",
    "passport_num": "passport_token",
}
LEFT_OUT = ("last_name", "first_name", "patronymic", "phone", "date_of_birth")
HASH_BLOCK = 64


def token(number: Column, kind: str, key: bytes) -> Column:
    """The token of a number of one kind, 64 hex digits; NULL stays NULL."""
    if not key:
        raise ValueError("the key is empty")
    padded = (hashlib.sha256(key).digest() if len(key) > HASH_BLOCK else key).ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in padded)) for pad in (0x36, 0x5C))
    message = F.encode(F.concat(F.lit(f"{kind}:"), number), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def pseudonymised(rows: DataFrame, key: bytes) -> DataFrame:
    """``rows`` with tokens for numbers and without names, phones and dates of birth."""
    return rows.select(*[
        token(F.col(c), TOKENS[c], key).alias(TOKENS[c]) if c in TOKENS else F.col(c)
        for c in rows.columns if c not in LEFT_OUT
    ])


def as_table(released: DataFrame, schema: T.StructType) -> DataFrame:
    """A released table under the column names of ``schema``, so that the fraud rules can read it.

    Tokens stand in for numbers, and what was left out is NULL.
    """
    def column(f: T.StructField) -> Column:
        return F.lit(None) if f.name in LEFT_OUT else F.col(TOKENS.get(f.name, f.name))

    return released.select(*[column(f).cast(f.dataType).alias(f.name) for f in schema.fields])
