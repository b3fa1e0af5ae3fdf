"""Conversions to and from date and time keys.

Timestamps are timezone-naive store-local time. Nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    hour,
    lit,
    make_date,
    make_dt_interval,
    unix_date,
    when,
    year,
)

from starmart.functions.columns import ColumnOrName, as_column
from starmart.model.period import Period

SECONDS_PER_DAY = 86_400
MIDNIGHT_KEY = 0

_DATETIME_KEY_MULTIPLIER = 100_000


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def is_in_period(timestamp: ColumnOrName, period: Period) -> Column:
    """Return whether a date or timestamp falls on a day in the period; null for null input."""
    return day_of(timestamp).between(period.first, period.last)


def month_key(day: ColumnOrName) -> Column:
    """Return the month of a date or timestamp as the integer ``YYYYMM``."""
    return year(day) * 100 + F.month(day)


def date_key(day: ColumnOrName) -> Column:
    """Return the day of a date or timestamp as the integer ``YYYYMMDD``."""
    return month_key(day) * 100 + dayofmonth(day)


def time_key(timestamp: ColumnOrName) -> Column:
    """Return the second of the day, rounded half up.

    The last half second of a day wraps to 0 without advancing the date key, so such a timestamp
    maps to the start of the same day.
    """
    return _rounded_seconds(timestamp) % SECONDS_PER_DAY


def datetime_key(timestamp: ColumnOrName) -> Column:
    """Pack a timestamp's date and time keys into a chronologically sortable ``YYYYMMDDsssss``.

    Aggregating with ``min`` then guarantees that both keys come from the same event.
    """
    return date_key(timestamp).cast(
        "bigint"
    ) * _DATETIME_KEY_MULTIPLIER + _rounded_seconds(timestamp)


def split_datetime_key(key_col: str) -> tuple[Column, Column]:
    """Split a column of ``datetime_key`` values into a date key and a time key."""
    return (
        expr(f"int({key_col} DIV {_DATETIME_KEY_MULTIPLIER})"),
        expr(f"int({key_col} % {_DATETIME_KEY_MULTIPLIER} % {SECONDS_PER_DAY})"),
    )


def default_time_key(day: ColumnOrName, default: int = MIDNIGHT_KEY) -> Column:
    """Return ``default`` as the time key for a date-only source, or null if the date is null."""
    return when(as_column(day).isNotNull(), lit(default))


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    return day_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def key_to_year(key: ColumnOrName) -> Column:
    """Extract the year from a date key."""
    return (as_column(key) / 10_000).cast("int")


def key_to_month(key: ColumnOrName) -> Column:
    """Extract the month from a date key, as ``YYYYMM``."""
    return (as_column(key) / 100).cast("int")


def key_to_day(key: ColumnOrName) -> Column:
    """Convert a date key to a date."""
    key = as_column(key)
    return make_date(key_to_year(key), key_to_month(key) % 100, key % 100)


def is_date_key(key_col: str) -> Column:
    """Return whether a positive number encodes a valid date; for example, 20240230 does not."""
    month = f"int({key_col} DIV 100 % 100)"
    day = f"{key_col} % 100"
    max_day = f"dayofmonth(last_day(make_date(int({key_col} DIV 10000), {month}, 1)))"
    return expr(
        f"if({month} NOT BETWEEN 1 AND 12, false, {day} > 0 AND {day} <= {max_day})"
    )


def keys_to_timestamp(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Convert a date key and a time key to a timestamp."""
    return key_to_day(date).cast("timestamp_ntz") + make_dt_interval(
        secs=as_column(time)
    )


def keys_to_seconds(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Convert a date key and a time key to epoch seconds, for comparison and subtraction."""
    return unix_date(key_to_day(date)).cast("bigint") * SECONDS_PER_DAY + as_column(
        time
    )


def months_between_keys(start_key: ColumnOrName, end_key: ColumnOrName) -> Column:
    """Return the number of calendar months from one ``YYYYMM`` key to another."""

    def to_month_index(key: Column) -> Column:
        return (key / 100).cast("int") * 12 + key % 100

    return to_month_index(as_column(end_key)) - to_month_index(as_column(start_key))


def _rounded_seconds(timestamp: ColumnOrName) -> Column:
    """Return the seconds since midnight, rounded half up, from 0 to 86,400 inclusive."""
    since_midnight = as_column(timestamp) - day_of(timestamp).cast("timestamp_ntz")
    return (since_midnight + expr("INTERVAL '0.5' SECOND")).cast("int")
