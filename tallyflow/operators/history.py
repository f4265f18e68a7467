"""Ordered views of stored traffic readings: chart series, latest rows and forward fills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    upper,
    when,
)

from tallyflow.functions.times import bucket_start, timestamp_ntz_lit
from tallyflow.operators.ranking import latest_k
from tallyflow.operators.series import (
    SlicedSeries,
    last_non_null,
    series_aggregate,
    row_number,
    running_sum,
    rolling_sum,
)
from tallyflow.operators.traffic import is_charted
from tallyflow.sensors import (
    CHANNELS,
    DISTANCE,
    NOISE_FLOOR,
    DEVICE_KEYS,
    SOUND,
    TRAFFIC_BUFFER_SIZE,
)
from tallyflow.session import materialize

ARRIVAL_ORDER = ("received_at", "kafka_partition", "kafka_offset")
EVENT_TIME_ORDER = ("event_ts", "kafka_partition", "kafka_offset", "received_at")


def _filter_sensor_values(readings: DataFrame) -> DataFrame:
    return readings.filter(
        col("sensor_type").isin(SOUND, DISTANCE) & isnotnull("value")
    )


def sensor_series(
    readings: DataFrame,
    noise_floor: float = NOISE_FLOOR,
    keys: Sequence[str] = DEVICE_KEYS,
) -> DataFrame:
    """Return audible sound readings and all distance readings, numbered by event time per sensor."""
    sensor_keys = [*keys, "sensor_type"]
    series = SlicedSeries.of(
        readings.filter(is_charted(noise_floor)), sensor_keys, EVENT_TIME_ORDER
    )
    numbered_df = series.add(point_no=row_number()).to_df()
    return numbered_df.select(*sensor_keys, "point_no", "event_ts", "value")


def latest_n_rows(
    df: DataFrame, n: int, order_by: Sequence[str] = EVENT_TIME_ORDER
) -> DataFrame:
    """Return the last ``n`` rows by ``order_by``, ranked so that ``place`` 1 is the latest.

    The first ``order_by`` column must be a timestamp. A sort with a limit would send ``n`` rows
    from every task to a single task. Instead, per-minute row counts give a cutoff time, and only
    rows from the cutoff onwards are read and numbered.
    """
    timestamp = col(order_by[0])
    row_count = col("count")
    minute_counts = (
        df.select(bucket_start(timestamp, "1 minute").alias("minute"))
        .groupBy("minute")
        .count()
    )
    cumulative = SlicedSeries.of(materialize(minute_counts), [], ["minute"])
    cumulative = cumulative.add(
        so_far=running_sum(row_count), total=series_aggregate(F.sum, row_count)
    ).to_df()
    recent_minutes = cumulative.filter(col("total") - col("so_far") < n)
    cutoff = recent_minutes.agg(F.min("minute")).first()[0]
    recent_series = SlicedSeries.of(
        df.filter(timestamp >= timestamp_ntz_lit(cutoff)), [], order_by
    )
    numbered_df = recent_series.add(
        _row_no=row_number(), _rows=series_aggregate(F.sum, lit(1))
    ).to_df()
    rank = (col("_rows") - col("_row_no") + 1).alias("place")
    return numbered_df.select(rank, *df.columns).filter(col("place") <= n)


def forward_fill_channels(updates: SlicedSeries) -> DataFrame:
    """Forward-fill each channel, using 0 before its first value, and add ``row_no``."""
    last_value_cols = {f"_{name}": last_non_null(col(name)) for name in CHANNELS}
    numbered_df = updates.add(row_no=row_number(), **last_value_cols).to_df()
    filled_cols = {name: coalesce(f"_{name}", lit(0.0)) for name in CHANNELS}
    return numbered_df.withColumns(filled_cols).drop(*last_value_cols)


def forward_fill(readings: DataFrame, keys: Sequence[str] = DEVICE_KEYS) -> DataFrame:
    """Return one wide row per non-null reading, forward-filling sound and distance by arrival.

    Sensor types are matched case-insensitively here. An unknown type updates no channel but still
    produces a row.
    """
    normalized_type = upper("sensor_type")
    updates_df = readings.filter(isnotnull("value")).withColumns(
        {
            name: when(normalized_type == sensor, col("value"))
            for name, sensor in CHANNELS.items()
        }
    )
    filled_df = forward_fill_channels(SlicedSeries.of(updates_df, keys, ARRIVAL_ORDER))
    return filled_df.select(*keys, "row_no", "event_ts", *CHANNELS)


def latest_n_per_sensor(
    readings: DataFrame, n: int = TRAFFIC_BUFFER_SIZE, keys: Sequence[str] = DEVICE_KEYS
) -> DataFrame:
    """Return each sensor's last ``n`` non-null readings by arrival; ``place`` 1 is the latest."""
    sensor_keys = [*keys, "sensor_type"]
    latest_df = latest_k(_filter_sensor_values(readings), sensor_keys, ARRIVAL_ORDER, n)
    return latest_df.select(*sensor_keys, "place", "event_ts", "value")


def recent_means(
    readings: DataFrame, n: int = TRAFFIC_BUFFER_SIZE, keys: Sequence[str] = DEVICE_KEYS
) -> DataFrame:
    """Compute the mean of each sensor's last ``n`` non-null readings by arrival."""
    return (
        latest_n_per_sensor(readings, n, keys)
        .groupBy(*keys, "sensor_type")
        .agg(count("*").alias("readings"), avg("value").alias("recent_mean"))
    )


def rolling_mean(
    readings: DataFrame, n: int = TRAFFIC_BUFFER_SIZE, keys: Sequence[str] = DEVICE_KEYS
) -> DataFrame:
    """Return each non-null reading with its sensor's ``n``-row rolling mean, in arrival order."""
    sensor_keys = [*keys, "sensor_type"]
    series = SlicedSeries.of(
        _filter_sensor_values(readings), sensor_keys, ARRIVAL_ORDER
    ).add(row_no=row_number(), recent=rolling_sum(col("value"), n))
    mean = (col("recent.total") / col("recent.rows")).alias("recent_mean")
    return series.to_df().select(*sensor_keys, "row_no", "event_ts", "value", mean)


def latest_values(readings: DataFrame, keys: Sequence[str] = DEVICE_KEYS) -> DataFrame:
    """Return the latest sound and distance by arrival, with their event times.

    A sensor with no readings gets a value of 0 and a null timestamp.
    """

    def latest_reading(sensor_type: str) -> Column:
        has_value = (col("sensor_type") == sensor_type) & isnotnull("value")
        return F.max(when(has_value, struct(*ARRIVAL_ORDER, "value", "event_ts")))

    sound = latest_reading(SOUND)
    distance = latest_reading(DISTANCE)
    return readings.groupBy(*keys).agg(
        coalesce(sound["value"], lit(0.0)).alias("sound_level"),
        sound["event_ts"].alias("sound_ts"),
        coalesce(distance["value"], lit(0.0)).alias("distance"),
        distance["event_ts"].alias("distance_ts"),
    )
