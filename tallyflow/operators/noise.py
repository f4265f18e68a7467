"""Profiles, chart series and exports of stored noise readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hour,
    isnotnull,
    max_by,
    min_by,
    struct,
    weekday,
)

from tallyflow.functions.numbers import percent
from tallyflow.functions.times import bucket_start
from tallyflow.operators.breaches import TIME_ORDER
from tallyflow.operators.distributions import Distribution, count_where
from tallyflow.operators.series import SlicedSeries, row_number
from tallyflow.sensors import BREACH_THRESHOLD, DEVICE_KEYS, VOLUME_CEILING


def get_time_order_columns(readings: DataFrame) -> tuple[str, ...]:
    """Return a noise table's sort columns: time, then reading id or Kafka partition and offset."""
    if "reading_id" in readings.columns:
        return TIME_ORDER
    return ("read_at", "kafka_partition", "kafka_offset")


def sort_and_number_readings(
    readings: DataFrame, order_by: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Sort all readings globally and add a 1-based row number, ``place``."""
    return (
        SlicedSeries.of(readings, [], order_by)
        .in_order()
        .add(place=row_number())
        .to_df()
    )


def build_weekly_profile(
    readings: DataFrame,
    threshold: float = BREACH_THRESHOLD,
    keys: Sequence[str] = DEVICE_KEYS,
) -> DataFrame:
    """Aggregate volume by weekday (1 is Monday) and hour, with loud and clipped percentages."""
    value = col("value")
    group_keys = [*keys, "day_of_week", "hour_of_day"]
    volumes_df = readings.filter(isnotnull("volume")).select(
        *keys,
        (weekday("read_at") + 1).alias("day_of_week"),
        hour("read_at").alias("hour_of_day"),
        col("volume").alias("value"),
    )
    stats_df = Distribution.of(volumes_df, group_keys).describe(
        percent(count_where(value > threshold), F.sum("n")).alias("above_pct"),
        percent(count_where(value >= VOLUME_CEILING), F.sum("n")).alias("ceiling_pct"),
    )
    return stats_df.select(
        *group_keys,
        "readings",
        col("mean_value").alias("mean_volume"),
        col("median_value").alias("median_volume"),
        "above_pct",
        "ceiling_pct",
    )


def downsample_by_minute(
    readings: DataFrame,
    keys: Sequence[str] = DEVICE_KEYS,
    order_by: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Aggregate each minute to its first, last, min, max and mean volume, preserving spikes."""
    sort_key = struct(*order_by)
    return (
        readings.filter(isnotnull("volume"))
        .withColumn("minute_start", bucket_start(col(order_by[0]), "1 minute"))
        .groupBy(*keys, "minute_start")
        .agg(
            count("*").alias("readings"),
            min_by("volume", sort_key).alias("first_volume"),
            max_by("volume", sort_key).alias("last_volume"),
            F.min("volume").alias("min_volume"),
            F.max("volume").alias("max_volume"),
            avg("volume").alias("mean_volume"),
        )
    )
