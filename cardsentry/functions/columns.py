"""Column expressions used across the operators.

All expressions are built-in Spark SQL functions, so they stay inside
whole-stage code generation.  Time arithmetic works on ``timestamp_ntz``
values without passing through the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsentry.schemas import AMOUNT_TYPE, FEED_EXTENSIONS

# A feed file name: FEED_DDMMYYYY.EXT or FEED_DDMMYYYY_N.EXT.
FEED_FILE_PATTERN = r"^(transactions|terminals|passport_blacklist)_([0-9]{8})(_[0-9]+)?\.(txt|xlsx)\z"
# The business date inside any file name of a feed table.
BATCH_DATE_PATTERN = r"_([0-9]{8})(_[0-9]+)?\.[A-Za-z]+\z"
# A transaction time as delivered: YYYY-MM-DD HH:MM:SS.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# An amount as delivered: digits, an optional minus, an optional comma or dot
# with one or two decimals.
AMOUNT_TEXT_PATTERN = r"^-?[0-9]+([.,][0-9]{1,2})?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_ddmmyyyy(text: str | Column) -> Column:
    """DDMMYYYY text to a date; impossible dates such as 31022021 give NULL."""
    return F.try_to_date(col_of(text), "ddMMyyyy")


def batch_date_of(file_name: str | Column = "file_name") -> Column:
    """The business date written in a feed file name."""
    return date_from_ddmmyyyy(F.regexp_extract(col_of(file_name), BATCH_DATE_PATTERN, 1))


def feed_of(file_name: str | Column = "file_name") -> Column:
    """The feed word of a valid feed file name, NULL for anything else."""
    name = col_of(file_name)
    feed = F.regexp_extract(name, FEED_FILE_PATTERN, 1)
    ext = F.regexp_extract(name, FEED_FILE_PATTERN, 4)
    expected = F.create_map(*[x for k, v in FEED_EXTENSIONS.items() for x in (F.lit(k), F.lit(v))])
    return F.when((feed != "") & (expected[feed] == ext), feed)


def parse_timestamp(text: str | Column) -> Column:
    """Text to ``timestamp_ntz``; NULL when it is no real time."""
    return col_of(text).try_cast("timestamp_ntz")


def is_timestamp_text(text: str | Column) -> Column:
    """True when the text is YYYY-MM-DD HH:MM:SS and a real calendar time."""
    t = col_of(text)
    return F.coalesce(t.rlike(TIMESTAMP_TEXT_PATTERN) & parse_timestamp(t).isNotNull(), F.lit(False))


def parse_amount(text: str | Column) -> Column:
    """Amount text with a decimal comma or dot to ``decimal(18,2)``."""
    return F.regexp_replace(col_of(text), ",", ".").try_cast(AMOUNT_TYPE)


def is_amount_text(text: str | Column) -> Column:
    """True when the text is a well-formed amount with comma or dot decimals."""
    t = col_of(text)
    return F.coalesce(t.rlike(AMOUNT_TEXT_PATTERN) & parse_amount(t).isNotNull(), F.lit(False))


def full_name(last: str | Column, first: str | Column, patronymic: str | Column) -> Column:
    """Last, first and patronymic joined by single spaces.

    A NULL part reads as empty text and both spaces stay, so a missing
    patronymic leaves a trailing space.
    """
    return F.concat(
        F.coalesce(col_of(last), F.lit("")),
        F.lit(" "),
        F.coalesce(col_of(first), F.lit("")),
        F.lit(" "),
        F.coalesce(col_of(patronymic), F.lit("")),
    )


def without_spaces(text: str | Column) -> Column:
    """Text without any white space; NULL when nothing is left."""
    return F.nullif(F.regexp_replace(col_of(text), r"(?U)\s+", ""), F.lit(""))


def midnight(d: str | Column) -> Column:
    """A date as the ``timestamp_ntz`` of its midnight."""
    return col_of(d).cast("timestamp_ntz")


def ts_literal(value: dt.date | dt.datetime) -> Column:
    """A Python date or datetime as a ``timestamp_ntz`` literal."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")


def _seconds_in_minute(ts: Column) -> Column:
    """Seconds within the minute, fraction included (``decimal(8,6)``)."""
    return F.extract(F.lit("SECOND"), ts)


def hour_start(ts: str | Column) -> Column:
    """Truncate a ``timestamp_ntz`` to its clock hour.

    Adds whole hours to the day's midnight, which is plain wall-clock
    arithmetic on ``timestamp_ntz`` and never consults the session time zone.
    """
    t = col_of(ts)
    return midnight(F.to_date(t)) + F.hour(t) * F.expr("INTERVAL '1' HOUR")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a ``timestamp_ntz``, by its wall-clock fields."""
    t = col_of(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds_of_day = F.hour(t).cast("long") * 3600 + F.minute(t).cast("long") * 60
    micros_in_minute = (_seconds_in_minute(t) * 1_000_000).cast("long")
    return days * 86_400_000_000 + seconds_of_day * 1_000_000 + micros_in_minute


def minus_one_second(ts: str | Column) -> Column:
    return col_of(ts) - F.expr("INTERVAL 1 SECOND")


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, a change to or from NULL included."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~a.eqNullSafe(b)
    return out
