"""TIMESTAMP_NTZ parsing, formatting and arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    greatest,
    length,
    lit,
    regexp_extract,
    replace,
    right,
    rpad,
    when,
    window,
    year,
)

# ISO 8601 timestamps as sent by the sensor boards. Some boards write the UTC offset twice.
_ISO_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_SUB_MICROSECOND_PATTERN = r"(?:(?<=\.\d{6})\d++)?"
_ISO_OFFSET_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d|\+00:00\+00:00)?"

_EPOCH = datetime(1970, 1, 1)
_SECONDS_PER_DAY = 86_400


def timestamp_ntz_lit(value: datetime | None) -> Column:
    """Convert a wall-clock datetime to a TIMESTAMP_NTZ literal."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def to_micros(interval: Column) -> Column:
    """Convert a day-time interval to microseconds."""
    return (interval.cast("decimal(18, 6)") * 1_000_000).cast("long")


def truncate_to_second(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to whole seconds."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + (timestamp - midnight).cast("long").cast("interval second")


def bucket_start(timestamp: Column, duration: str) -> Column:
    """Return the start of the tumbling window that contains ``timestamp``.

    ``duration`` is an interval such as ``"1 minute"``. Selecting this column drops rows with a
    null timestamp.
    """
    return window(timestamp, duration)["start"]


def format_iso(timestamp: Column) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-ddTHH:mm:ss.SSSSSS``."""
    text = replace(timestamp.cast("string"), lit(" "), lit("T"))
    return rpad(rpad(text, greatest(length(text), lit(20)), "."), 26, "0")


def parse_iso_local(text: Column, allow_sub_micros: bool = True) -> Column:
    """Parse an ISO 8601 string as local time, ignoring its offset. Return null if it is invalid.

    Fractional seconds beyond microsecond precision are truncated, or treated as invalid if
    ``allow_sub_micros`` is false.
    """
    sub_micros = _SUB_MICROSECOND_PATTERN if allow_sub_micros else ""
    local_time = regexp_extract(
        text, rf"\A({_ISO_DATETIME_PATTERN}){sub_micros}{_ISO_OFFSET_PATTERN}\z", 1
    )
    return local_time.try_cast("timestamp_ntz")


def parse_iso_offset(text: Column) -> Column:
    """Parse the ``[+-]HH:MM`` offset of a valid ISO 8601 string as an interval; null if absent."""
    suffix = right(text, lit(6))
    has_sign = suffix.startswith("+") | suffix.startswith("-")
    return when(has_sign, suffix.try_cast("interval hour to minute"))


def format_epoch(seconds: Column) -> Column:
    """Format Unix epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return (timestamp_ntz_lit(_EPOCH) + seconds.try_cast("interval second")).cast(
        "string"
    )


def epoch_year(seconds: Column) -> Column:
    """Extract the UTC year from Unix epoch seconds."""
    return year(date_from_unix_date(floor(seconds / _SECONDS_PER_DAY).try_cast("int")))
