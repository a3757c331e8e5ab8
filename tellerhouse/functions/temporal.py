"""Arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

Several built-ins, such as ``date_trunc`` and ``unix_timestamp``, convert through the session time
zone, which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_add, expr, floor, lit, substring_index, when

from tellerhouse.functions.columns import ColumnLike, as_column
from tellerhouse.model import DATE, LONG, TEXT, TIMESTAMP

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_TIMESTAMP_OVERFLOW_PATTERN = r"9999-12-31 23:59:59\.[5-9]"

# Day 0 of Excel serial dates.
_EXCEL_EPOCH = date(1899, 12, 30)


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime.combine(day, time.min)


def moment(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal; ``lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def calendar_day(value: date | None) -> Column:
    """Return a date literal; ``lit`` fails for dates before the year 1000."""
    return lit(value and value.isoformat()).cast(DATE)


def to_midnight(date_col: ColumnLike) -> Column:
    """Convert a date column to a start-of-day timestamp."""
    return as_column(date_col).cast(TIMESTAMP)


def cast_to_date(timestamp: ColumnLike) -> Column:
    return as_column(timestamp).cast(DATE)


def shift_timestamp(timestamp: ColumnLike, offset: timedelta) -> Column:
    return as_column(timestamp) + lit(offset)


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast(LONG)


def to_ordinal_seconds(timestamp: ColumnLike) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01 00:00:00."""
    return seconds_between(moment(datetime.min), timestamp)


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of timestamps."""
    return duration // timedelta.resolution


def to_ordinal_micros(timestamp: ColumnLike) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01 00:00:00."""
    seconds = (as_column(timestamp) - moment(datetime.min)).cast("decimal(18,6)")
    return (seconds * duration_micros(SECOND)).cast(LONG)


def time_slot(timestamp: ColumnLike, width: timedelta) -> Column:
    """Return the index of the fixed-width time slot that contains a timestamp."""
    return floor(to_ordinal_seconds(timestamp) / width.total_seconds())


def slot_start(slot: ColumnLike, width: timedelta) -> Column:
    """Return the start timestamp of a ``time_slot``."""
    return moment(datetime.min) + lit(width) * as_column(slot)


def round_to_second(timestamp: ColumnLike) -> Column:
    """Round a timestamp half up to the nearest second."""
    return slot_start(
        to_ordinal_seconds(shift_timestamp(timestamp, SECOND / 2)), SECOND
    )


def format_timestamp(timestamp: ColumnLike) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(as_column(timestamp).cast(TEXT), ".", 1)


def parse_timestamp(text: ColumnLike) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds; return null if invalid."""
    text = as_column(text)
    is_well_formed = text.rlike(
        rf"\A(?!{_TIMESTAMP_OVERFLOW_PATTERN}){_DATE_PATTERN} {_TIME_PATTERN}\z"
    )
    return when(is_well_formed, text.try_cast(TIMESTAMP))


def parse_date(text: ColumnLike) -> Column:
    """Parse a ``yyyy-MM-dd`` date; return null if invalid."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast(DATE))


def excel_serial_to_date(serial: ColumnLike) -> Column:
    """Convert an Excel serial number to a date; return null outside years 1 to 9999."""
    days = as_column(serial).try_cast("double").try_cast("int")
    is_in_range = days.between(
        (date.min - _EXCEL_EPOCH).days, (date.max - _EXCEL_EPOCH).days
    )
    return when(is_in_range, date_add(lit(_EXCEL_EPOCH), days))
