"""Alignment and correlation of a device's sound and distance readings.

Readings are paired when they fall in the same time bucket, one second by default, so ``m`` sound
and ``n`` distance readings produce ``m * n`` pairs. The correlation never materializes those pairs.
It uses *blocks*: sufficient statistics (pair count, means, variances and covariance) that can be
merged exactly. A single bucket's block has zero covariance, since its pairs are a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    nanvl,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tallyflow.functions.numbers import sum_or_zero
from tallyflow.functions.times import bucket_start, to_micros
from tallyflow.operators.distributions import with_total_rows
from tallyflow.operators.series import SlicedSeries, next_non_null, running_max
from tallyflow.operators.skew import many_to_many_join
from tallyflow.sensors import DISTANCE, MIN_CORRELATION_PAIRS, DEVICE_KEYS, SOUND

_PAIRED_SENSORS = ("sound", "distance")


def with_time_bucket(readings: DataFrame, bucket: str = "1 second") -> DataFrame:
    """Add ``bucket_start``, the start of the time bucket used to pair readings."""
    return readings.withColumn("bucket_start", bucket_start(col("event_ts"), bucket))


def align_sensors(
    readings: DataFrame, bucket: str = "1 second", keys: Sequence[str] = DEVICE_KEYS
) -> DataFrame:
    """Return every pair as ``(*keys, bucket_start, sound, distance)``, for scatter plots."""

    def select_sensor(sensor_type: str, alias: str) -> DataFrame:
        sensor_df = with_time_bucket(
            readings.filter(col("sensor_type") == sensor_type), bucket
        )
        return sensor_df.select(*keys, "bucket_start", col("value").alias(alias))

    sound_df = select_sensor(SOUND, "sound")
    distance_df = select_sensor(DISTANCE, "distance")
    return many_to_many_join(sound_df, distance_df, [*keys, "bucket_start"])


def align_nearest(
    readings: DataFrame,
    tolerance: timedelta = timedelta(seconds=1),
    keys: Sequence[str] = DEVICE_KEYS,
) -> DataFrame:
    """Match each sound reading to the ``distance`` nearest in time, or null if beyond ``tolerance``.

    This is a bidirectional as-of join over one sorted series, so no candidate pairs are generated.
    Ties go to the earlier distance reading, then to the lowest Kafka partition and offset.
    """
    event_ts = col("event_ts")
    is_sound = col("sensor_type") == SOUND
    valid_df = readings.filter(
        col("sensor_type").isin(SOUND, DISTANCE) & isnotnull("value")
    )
    # Invert the tie-breakers so that the maximum candidate is the latest, then the first one sent.
    tie_breaker = struct(
        bitwise_not("kafka_partition"),
        bitwise_not("kafka_offset"),
        event_ts - col("received_at"),
    )
    candidate = when(
        ~is_sound, struct(event_ts.alias("distance_ts"), tie_breaker, "value")
    )
    # DISTANCE sorts before SOUND, so a distance reading with the same timestamp counts as earlier.
    order = [
        "event_ts",
        "sensor_type",
        "kafka_partition",
        "kafka_offset",
        "received_at",
    ]
    with_neighbours = SlicedSeries.of(valid_df, keys, order).add(
        earlier=running_max(candidate), later=next_non_null(candidate)
    )
    tolerance_us = tolerance // timedelta(microseconds=1)
    lag_us = to_micros(event_ts - col("earlier.distance_ts"))
    lead_us = to_micros(col("later.distance_ts") - event_ts)
    nearest = when(lag_us <= least(lead_us, lit(tolerance_us)), col("earlier")).when(
        lead_us <= tolerance_us, col("later")
    )
    return (
        with_neighbours.to_df()
        .filter(is_sound)
        .select(
            *keys,
            "kafka_partition",
            "kafka_offset",
            event_ts,
            col("value").alias("sound"),
            nearest["value"].alias("distance"),
            nearest["distance_ts"].alias("distance_ts"),
        )
    )


def _mean(value: Column) -> Column:
    """Return the mean, exact for constant input so that rounding adds no variance to a stuck sensor."""
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))


def _variance(value: Column) -> Column:
    """Return the population variance, exactly 0 for constant input."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(var_pop(value))


def conditional_moments(condition: Column) -> Column:
    """Aggregate the row count, non-null count, mean and variance of readings matching ``condition``."""
    value = when(condition, col("value"))
    return struct(
        count_if(condition).alias("rows"),
        count(value).alias("known"),
        _mean(value).alias("mean"),
        _variance(value).alias("variance"),
    )


def block_from_moments(sound: Column, distance: Column) -> Column:
    """Build the block for all pairs of two sets of readings from their :func:`conditional_moments`."""
    return struct(
        (sound["rows"] * distance["rows"]).alias("pairs"),
        (sound["known"] * distance["known"]).cast("double").alias("weight"),
        sound["mean"].alias("sound_mean"),
        sound["variance"].alias("sound_variance"),
        distance["mean"].alias("distance_mean"),
        distance["variance"].alias("distance_variance"),
        lit(0.0).alias("covariance"),
    )


def group_blocks(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate blocks of equal weight, leaving few rows per key.

    Equal weights allow the use of Spark's built-in single-pass variance and covariance.
    """
    moment_aggs = []
    for sensor in _PAIRED_SENSORS:
        mean_col = f"{sensor}_mean"
        variance_col = f"{sensor}_variance"
        moment_aggs.append(_mean(col(mean_col)).alias(mean_col))
        moment_aggs.append(
            (avg(variance_col) + _variance(col(mean_col))).alias(variance_col)
        )
    return (
        blocks.groupBy(*keys, col("weight").alias("each"))
        .agg(
            F.sum("pairs").alias("pairs"),
            F.sum("weight").alias("weight"),
            *moment_aggs,
            (avg("covariance") + covar_pop("sound_mean", "distance_mean")).alias(
                "covariance"
            ),
        )
        .drop("each")
    )


def pair_blocks(
    readings: DataFrame, bucket: str = "1 second", keys: Sequence[str] = DEVICE_KEYS
) -> DataFrame:
    """Summarise each key's pairs as blocks. A key without pairs gets an empty block."""
    sensor = col("sensor_type")
    block = block_from_moments(
        conditional_moments(sensor == SOUND), conditional_moments(sensor == DISTANCE)
    )
    buckets = (
        with_time_bucket(readings, bucket)
        .groupBy(*keys, "bucket_start")
        .agg(block.alias("block"))
    )
    return group_blocks(buckets.select(*keys, "block.*"), keys)


def merge_blocks(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the blocks into one per key.

    Sums are centred on the means of the highest-weight block to avoid precision loss on large values.
    """
    weight = col("weight")
    origins = {
        f"{sensor}_origin": max_by(f"{sensor}_mean", weight).over(
            Window.partitionBy(*keys)
        )
        for sensor in _PAIRED_SENSORS
    }
    offset = {
        sensor: col(f"{sensor}_mean") - col(f"{sensor}_origin")
        for sensor in _PAIRED_SENSORS
    }

    def weighted_avg(value: Column) -> Column:
        return try_divide(F.sum(weight * value), F.sum(weight))

    def merge_covariance(moment_col: str, a: str, b: str) -> Column:
        shifted_moment = weighted_avg(col(moment_col) + offset[a] * offset[b])
        return (
            shifted_moment - weighted_avg(offset[a]) * weighted_avg(offset[b])
        ).alias(moment_col)

    means = (
        (first(f"{s}_origin") + weighted_avg(offset[s])).alias(f"{s}_mean")
        for s in _PAIRED_SENSORS
    )
    return (
        blocks.withColumns(origins)
        .groupBy(*keys)
        .agg(
            sum_or_zero("pairs").alias("pairs"),
            F.sum(weight).alias("weight"),
            *means,
            *(
                merge_covariance(f"{sensor}_variance", sensor, sensor)
                for sensor in _PAIRED_SENSORS
            ),
            merge_covariance("covariance", *_PAIRED_SENSORS),
        )
    )


def pearson_correlation(
    merged_df: DataFrame, keys: Sequence[str], min_pairs: int = MIN_CORRELATION_PAIRS
) -> DataFrame:
    """Return ``(*keys, pairs, correlation)`` from merged blocks.

    The correlation is null with fewer than ``min_pairs`` pairs, and otherwise 0 if undefined.
    Pairs containing a null count towards ``pairs`` but are excluded from the coefficient.
    """
    stddev_product = sqrt("sound_variance") * sqrt("distance_variance")
    coefficient = coalesce(try_divide("covariance", stddev_product), lit(0.0))
    clamped = greatest(lit(-1.0), least(nanvl(coefficient, lit(0.0)), lit(1.0)))
    correlation = when(col("pairs") >= min_pairs, clamped)
    return merged_df.select(*keys, "pairs", correlation.alias("correlation"))


def sensor_correlation(
    readings: DataFrame,
    bucket: str = "1 second",
    keys: Sequence[str] = DEVICE_KEYS,
    fleet: bool = False,
) -> DataFrame:
    """Compute the Pearson correlation of unfiltered sound and distance readings per key.

    If ``fleet`` is set, an extra row with a null ``device_id`` covers the pairs of all devices.
    """
    blocks = pair_blocks(readings, bucket, keys)
    if fleet:
        # Add an empty block so that the fleet row exists even when there are no readings.
        empty_block = readings.sparkSession.range(1, numPartitions=1).select(
            lit(0).alias("pairs")
        )
        with_totals = with_total_rows(blocks, "device_id").unionByName(
            empty_block, allowMissingColumns=True
        )
        blocks = group_blocks(with_totals, keys)
    return pearson_correlation(merge_blocks(blocks, keys), keys)
