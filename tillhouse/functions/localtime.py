"""Conversions between epoch milliseconds and the shop's local dates and datetime strings.

The time zone is always passed explicitly, as an offset such as ``+08:00`` or a region ID such as ``Europe/Paris``.
Results do not depend on the session or system time zone, and invalid input values never raise an error.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    datediff,
    expr,
    lit,
    pmod,
    timestamp_millis,
    unix_date,
    unix_millis,
    when,
)

from tillhouse.functions.numbers import as_column, truncating_divide, floor_divide

SHOP_TIMEZONE = "+08:00"

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Values further than this from the Unix epoch overflow a Spark timestamp and are converted to null.
_TIMESTAMP_LIMIT_MS = 9 * 10**15

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATETIME_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_epoch_ms(text: Column | str, zone: str = SHOP_TIMEZONE) -> Column:
    """Parse a local ``yyyy-MM-dd HH:mm:ss`` string to epoch milliseconds, returning null if it is invalid."""
    timestamp = _parse_strict(text, _DATETIME_PATTERN, "timestamp_ntz")
    offset_ms = _get_fixed_offset_ms(zone)
    if offset_ms is None:
        timestamp = convert_timezone(lit(zone), lit("UTC"), timestamp)
        offset_ms = 0
    return (timestamp - _epoch_ntz()).cast("long") * SECOND_MS - offset_ms


def parse_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` string to a date, returning null if it is invalid."""
    return _parse_strict(text, _DATE_PATTERN, "date")


def to_local_date(millis: Column | str, zone: str = SHOP_TIMEZONE) -> Column:
    """Convert epoch milliseconds to a local date."""
    offset_ms = _get_fixed_offset_ms(zone)
    if offset_ms is None:
        return to_local_timestamp(millis, zone).cast("date")
    return date_from_unix_date(
        floor_divide(_null_if_out_of_range(millis) + offset_ms, DAY_MS).cast("int")
    )


def to_day_timestamp(millis: Column | str, zone: str = SHOP_TIMEZONE) -> Column:
    """Convert epoch milliseconds to midnight UTC of the local date, for state and joins at day granularity."""
    return timestamp_millis(
        unix_date(to_local_date(millis, zone)).cast("long") * DAY_MS
    )


def get_arrival_date(zone: str = SHOP_TIMEZONE) -> Column:
    """Return the local date on which a message was received."""
    return to_local_date(unix_millis("received_at"), zone)


def to_local_timestamp(millis: Column | str, zone: str = SHOP_TIMEZONE) -> Column:
    """Convert epoch milliseconds to a local ``timestamp_ntz`` with second precision."""
    offset_ms = _get_fixed_offset_ms(zone)
    seconds = floor_divide(_null_if_out_of_range(millis) + (offset_ms or 0), SECOND_MS)
    timestamp = _epoch_ntz() + expr("INTERVAL '1' SECOND") * seconds
    return (
        convert_timezone(lit("UTC"), lit(zone), timestamp)
        if offset_ms is None
        else timestamp
    )


def format_local_time(millis: Column | str, zone: str = SHOP_TIMEZONE) -> Column:
    """Format epoch milliseconds as a local ``yyyy-MM-dd HH:mm:ss`` string."""
    return to_local_timestamp(millis, zone).cast("string")


def window_start(millis: Column | str, length_ms: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``millis``."""
    millis = _null_if_out_of_range(millis)
    return millis - pmod(millis, lit(length_ms))


def window_bounds(
    start_ms: Column | str, length_ms: int, zone: str = SHOP_TIMEZONE
) -> list[Column]:
    """Return a window's start (``stt``) and exclusive end (``edt``) as local datetime strings."""
    start_ms = as_column(start_ms)
    return [
        format_local_time(start_ms, zone).alias("stt"),
        format_local_time(start_ms + length_ms, zone).alias("edt"),
    ]


def compute_age(birthday: Column | str, as_of_date: dt.date) -> Column:
    """Compute age on ``as_of_date`` in whole 365-day years. This is the shop's business rule, not calendar age."""
    return truncating_divide(datediff(lit(as_of_date), parse_date(birthday)), 365).cast(
        "int"
    )


def _parse_strict(text: Column | str, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def _null_if_out_of_range(millis: Column | str) -> Column:
    millis = as_column(millis)
    return when(millis.between(-_TIMESTAMP_LIMIT_MS, _TIMESTAMP_LIMIT_MS), millis)


def _epoch_ntz() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _get_fixed_offset_ms(zone: str) -> int | None:
    """Return the zone's fixed UTC offset, or None for a region ID. A fixed offset needs only plain arithmetic."""
    match = re.fullmatch(
        r"([+-])(\d\d):(\d\d)", "+00:00" if zone in ("UTC", "Z") else zone
    )
    if match is None:
        return None
    abs_offset_ms = int(match[2]) * HOUR_MS + int(match[3]) * MINUTE_MS
    return -abs_offset_ms if match[1] == "-" else abs_offset_ms
