"""Table schemas and fixed values shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# End of an open terminal version.
OPEN_END = dt.datetime(2999, 12, 31, 23, 59, 59)
OPEN_END_SQL = "TIMESTAMP_NTZ '2999-12-31 23:59:59'"

# The three daily feeds, in the order of the file-name pattern.
FEED_TRANSACTIONS = "transactions"
FEED_TERMINALS = "terminals"
FEED_BLACKLIST = "passport_blacklist"
FEEDS = (FEED_TRANSACTIONS, FEED_TERMINALS, FEED_BLACKLIST)
FEED_EXTENSIONS = {FEED_TRANSACTIONS: "txt", FEED_TERMINALS: "xlsx", FEED_BLACKLIST: "xlsx"}

# Result values that the rules compare with; case matters.
RESULT_SUCCESS = "SUCCESS"
RESULT_REJECT = "REJECT"

# Event types written to the fraud report, one per rule.
RULE_BLACKLISTED_PASSPORT = "blacklisted_passport"
RULE_EXPIRED_PASSPORT = "expired_passport"
RULE_EXPIRED_ACCOUNT = "expired_account"
RULE_MULTI_CITY = "multi_city"
RULE_AMOUNT_PROBING = "amount_probing"
RULES = (
    RULE_BLACKLISTED_PASSPORT,
    RULE_EXPIRED_PASSPORT,
    RULE_EXPIRED_ACCOUNT,
    RULE_MULTI_CITY,
    RULE_AMOUNT_PROBING,
)

# Original Russian report labels for the five rules, in rule order, for
# reports that must show the labels the bank's analysts know.
RULE_LABELS_RU = {
    RULE_BLACKLISTED_PASSPORT: "Паспорт в черном списке",
    RULE_EXPIRED_PASSPORT: "Просроченный паспорт",
    RULE_EXPIRED_ACCOUNT: "Просроченный договор",
    RULE_MULTI_CITY: "Разные города",
    RULE_AMOUNT_PROBING: "Подбор суммы",
}

# Column width limits of the warehouse: terminal addresses may hold 256
# characters, every other text column 128.
TEXT_LIMIT_DEFAULT = 128
TEXT_LIMITS = {"terminal_address": 256}

# Reasons for quarantining a transaction feed row, in the order checked.
REJECT_MISSING_ID = "missing_id"
REJECT_BAD_DATE = "bad_date"
REJECT_BAD_AMOUNT = "bad_amount"
REJECT_CONFLICT = "conflict"

AMOUNT_TYPE = T.DecimalType(18, 2)
TOTAL_AMOUNT_TYPE = T.DecimalType(38, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S = T.StringType()
TS = T.TimestampNTZType()
D = T.DateType()

TXN_FEED = _schema(
    ("transaction_id", S), ("transaction_date", S), ("amount", S), ("card_num", S),
    ("oper_type", S), ("oper_result", S), ("terminal", S), ("file_name", S),
)
TERMINAL_FEED = _schema(
    ("terminal_id", S), ("terminal_type", S), ("terminal_city", S),
    ("terminal_address", S), ("file_name", S),
)
BLACKLIST_FEED = _schema(("entry_date", D), ("passport", S), ("file_name", S))
CARDS = _schema(("card_num", S), ("account", S), ("create_dt", D), ("update_dt", D))
ACCOUNTS = _schema(
    ("account", S), ("valid_to", D), ("client", S), ("create_dt", D), ("update_dt", D)
)
CARD_HOLDERS = _schema(
    ("client_id", S), ("last_name", S), ("first_name", S), ("patronymic", S),
    ("date_of_birth", D), ("passport_num", S), ("passport_valid_to", D), ("phone", S),
    ("create_dt", D), ("update_dt", D),
)
FEED_FILES = _schema(("file_name", S), ("size_bytes", T.LongType()), ("modified_at", TS))

FACT_TRANSACTIONS = _schema(
    ("trans_id", S), ("trans_date", TS), ("card_num", S), ("oper_type", S),
    ("amt", AMOUNT_TYPE), ("oper_result", S), ("terminal", S), ("batch_date", D),
)
TERMINAL_HISTORY = _schema(
    ("terminal_id", S), ("terminal_type", S), ("terminal_city", S), ("terminal_address", S),
    ("effective_from", TS), ("effective_to", TS), ("deleted_flg", T.ShortType()),
)
FACT_BLACKLIST = _schema(("passport_num", S), ("entry_dt", D))
HITS = _schema(
    ("trans_id", S), ("event_dt", TS), ("passport", S), ("fio", S), ("phone", S),
    ("event_type", S),
)
REPORT = _schema(
    ("event_dt", TS), ("passport", S), ("fio", S), ("phone", S), ("event_type", S),
    ("report_dt", TS),
)
#: For each table that a step fills: the rows it took in, and what became of them.
ROW_COUNTS = T.ArrayType(_schema(("table_name", S), ("rows_in", T.LongType()), ("rows_out", T.LongType())))
AUDIT = _schema(
    ("batch_date", D), ("step_no", T.IntegerType()), ("process_name", S), ("status", S),
    ("start_time", TS), ("end_time", TS), ("error_message", S), ("row_counts", ROW_COUNTS),
)
LEDGER = _schema(
    ("file_name", S), ("feed", S), ("batch_date", D), ("rows", T.LongType()),
    ("ingested_at", TS),
)

# Raw input tables by name, as a data team receives them.
RAW_TABLES = {
    "txn_feed": TXN_FEED,
    "terminal_snapshots": TERMINAL_FEED,
    "blacklist_feed": BLACKLIST_FEED,
    "cards": CARDS,
    "accounts": ACCOUNTS,
    "card_holders": CARD_HOLDERS,
    "feed_files": FEED_FILES,
}

HISTORY_COLUMNS = [f.name for f in TERMINAL_HISTORY.fields]
HIT_COLUMNS = [f.name for f in HITS.fields]
REPORT_COLUMNS = [f.name for f in REPORT.fields]
TERMINAL_ATTRS = ("terminal_type", "terminal_city", "terminal_address")
