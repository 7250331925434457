"""Helpers for UTC epoch milliseconds, all independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The first millisecond of the year 1 and the last of the year 9999.
EARLIEST_MS = -62_135_596_800_000
LATEST_MS = 253_402_300_799_999

# How far out of order a stream may deliver its records.
MAX_OUT_OF_ORDER_MS = 5 * SECOND_MS

UNKNOWN_DAY = "unknown"

_EPOCH = date(1970, 1, 1)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def arrival_ms() -> Column:
    """Return the time a record arrived in its topic, floored to epoch milliseconds."""
    return unix_millis("arrived_at")


def floor_to(value: Column | str, width: int) -> Column:
    """Round ``value`` toward negative infinity to a multiple of ``width``."""
    value = as_column(value)
    return value - pmod(value, lit(width))


def utc_date(epoch_ms: Column | str) -> Column:
    """Convert a column of epoch milliseconds to a UTC date."""
    return date_from_unix_date((floor_to(epoch_ms, DAY_MS) / DAY_MS).cast("int"))


def is_valid_epoch_ms(epoch_ms: Column | str) -> Column:
    """Check that ``epoch_ms`` is in the years 1970 to 9999, to reject sentinel values and microsecond timestamps."""
    return as_column(epoch_ms).between(0, LATEST_MS)


def format_day(epoch_ms: Column | str) -> Column:
    """Format the UTC date as ``yyyy-MM-dd``, or return ``unknown`` for a null or out-of-range timestamp."""
    return when(
        is_valid_epoch_ms(epoch_ms), utc_date(epoch_ms).cast("string")
    ).otherwise(UNKNOWN_DAY)


def date_to_epoch_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - _EPOCH).days * DAY_MS


def epoch_ms_to_date(epoch_ms: int) -> date:
    """Convert epoch milliseconds to a UTC date."""
    return _EPOCH + timedelta(days=epoch_ms // DAY_MS)


def arrived_between(start_date: date, end_date: date) -> Column:
    """Check whether a record arrived in an inclusive UTC date range. Supports Parquet predicate pushdown."""
    start, end = (
        timestamp_millis(lit(ms))
        for ms in (date_to_epoch_ms(start_date), date_to_epoch_ms(end_date) + DAY_MS)
    )
    return (col("arrived_at") >= start) & (col("arrived_at") < end)
