"""Column expressions: parsing, name formatting and time arithmetic."""

from cardsentry.functions.columns import (
    batch_date_of,
    date_literal,
    epoch_micros,
    feed_of,
    full_name,
    hour_start,
    is_amount_text,
    is_timestamp_text,
    midnight,
    minus_one_second,
    null_safe_differs,
    parse_amount,
    parse_timestamp,
    ts_literal,
)

__all__ = [
    "batch_date_of",
    "date_literal",
    "epoch_micros",
    "feed_of",
    "full_name",
    "hour_start",
    "is_amount_text",
    "is_timestamp_text",
    "midnight",
    "minus_one_second",
    "null_safe_differs",
    "parse_amount",
    "parse_timestamp",
    "ts_literal",
]
