"""Time range filters for stored readings. Bounds are literals, enabling predicate pushdown."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyflow.functions.times import timestamp_ntz_lit
from tallyflow.sensors import LOOKBACK_HOURS
from tallyflow.sources.stores import EVENT_DATE_COLUMN

# Format of user-supplied range bounds.
BOUND_FORMAT = "%Y-%m-%d %H:%M:%S"


def resolve_range(
    start: datetime | str | None, end: datetime | str | None, now: datetime
) -> tuple[datetime, datetime]:
    """Parse both bounds, falling back to the 24 hours up to ``now`` if either is invalid."""

    def parse(bound: datetime | str | None) -> datetime:
        return (
            bound
            if isinstance(bound, datetime)
            else datetime.strptime(bound, BOUND_FORMAT)
        )

    try:
        return parse(start), parse(end)
    except (TypeError, ValueError):
        return now - timedelta(hours=LOOKBACK_HOURS), now


def between(
    df: DataFrame, ts_col: str, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Filter rows from ``start`` to ``end`` inclusive, pruning date partitions where present."""
    df = df.filter(col(ts_col) >= timestamp_ntz_lit(start))
    if end is not None:
        df = df.filter(col(ts_col) <= timestamp_ntz_lit(end))
    if EVENT_DATE_COLUMN in df.columns:
        df = df.filter(col(EVENT_DATE_COLUMN) >= timestamp_ntz_lit(start).cast("date"))
        if end is not None:
            df = df.filter(
                col(EVENT_DATE_COLUMN) <= timestamp_ntz_lit(end).cast("date")
            )
    return df


def filter_last_hours(
    readings_df: DataFrame, now: datetime, hours: float = LOOKBACK_HOURS
) -> DataFrame:
    """Return traffic readings since ``hours`` before ``now``, including future-dated rows."""
    return between(readings_df, "event_ts", now - timedelta(hours=hours))
