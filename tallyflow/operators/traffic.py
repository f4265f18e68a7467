"""Summary statistics, band percentages and hourly profiles of stored traffic readings.

Analyses include all DISTANCE rows, and the SOUND rows at or above a noise floor. Sensor types are
matched exactly, and rows are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    try_divide,
    when,
)

from tallyflow.functions.times import bucket_start, timestamp_ntz_lit
from tallyflow.operators.correlation import (
    merge_blocks,
    pair_blocks,
    pearson_correlation,
)
from tallyflow.operators.distributions import (
    Distribution,
    count_where,
    merge_value_counts,
    value_counts,
    with_total_rows,
)
from tallyflow.operators.skew import partial_merge_key
from tallyflow.operators.time_ranges import filter_last_hours
from tallyflow.sensors import (
    DISTANCE,
    INTENSITY_BIN_EDGES,
    LOOKBACK_PRESETS,
    NOISE_FLOOR,
    DEVICE_KEYS,
    PROXIMITY_BIN_EDGES,
    SOUND,
)
from tallyflow.session import materialize

_STAT_NAMES = ("mean", "median", "stddev", "min", "max")
# Relative floating-point error from summing a few million doubles.
_ROUNDING_TOLERANCE = 1e-10


def _is_sound() -> Column:
    return col("sensor_type") == SOUND


def _is_distance() -> Column:
    return col("sensor_type") == DISTANCE


def is_audible(floor: float) -> Column:
    """Match sound readings at or above the noise ``floor``."""
    return _is_sound() & (col("value") >= floor)


def is_charted(floor: float) -> Column:
    """Match audible sound readings and all distance readings."""
    return is_audible(floor) | _is_distance()


def is_included_in_stats(floor: float) -> Column:
    """Match the readings used in statistics and histograms. A floor of 0 or less is ignored."""
    return is_charted(floor) if floor > 0 else _is_sound() | _is_distance()


def build_sensor_distribution(
    readings: DataFrame,
    floor: float = NOISE_FLOOR,
    keys: Sequence[str] = DEVICE_KEYS,
    fleet: bool = False,
) -> Distribution:
    """Build the value distribution per key and sensor, for ``describe`` or ``histogram``.

    If ``fleet`` is true, add groups with a null ``device_id`` that aggregate all devices.
    """
    group_cols = [*keys, "sensor_type"]
    counts = value_counts(readings.filter(is_included_in_stats(floor)), group_cols)
    if fleet:
        counts = merge_value_counts(with_total_rows(counts, "device_id"), group_cols)
    return Distribution.from_counts(counts, group_cols)


def compute_lookback_stats(
    readings: DataFrame,
    now: datetime,
    presets: Sequence[int] = LOOKBACK_PRESETS,
    floor: float = NOISE_FLOOR,
) -> DataFrame:
    """Compute fleet statistics per lookback window in ``presets``, in one scan of the longest."""

    def hours_if_in_window(hours: int) -> Column:
        return when(
            col("event_ts") >= timestamp_ntz_lit(now - timedelta(hours=hours)), hours
        )

    shortest_window = coalesce(*map(hours_if_in_window, sorted(presets))).alias(
        "shortest"
    )
    recent_df = filter_last_hours(readings, now, max(presets)).filter(
        is_included_in_stats(floor)
    )
    counts = (
        value_counts(recent_df, [shortest_window, "sensor_type"])
        .withColumn("hours_back", explode(lit(list(presets))))
        .filter(col("hours_back") >= col("shortest"))
    )
    group_cols = ["hours_back", "sensor_type"]
    return Distribution.from_counts(
        merge_value_counts(counts, group_cols), group_cols
    ).describe()


def sweep_noise_floors(
    readings: DataFrame,
    floors: Sequence[int] = range(0, 101, 5),
    keys: Sequence[str] = DEVICE_KEYS,
) -> DataFrame:
    """Compute sound statistics per key and noise floor (``threshold``) in a single pass."""
    floor = col("threshold")
    counts = (
        value_counts(readings.filter(_is_sound()), keys)
        .withColumn("threshold", explode(lit(list(floors))))
        .filter((floor <= 0) | (col("value") >= floor))
    )
    return Distribution.from_counts(counts, [*keys, "threshold"]).describe()


def approx_quantiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    floor: float = NOISE_FLOOR,
    sketch_size: int = 2000,
) -> DataFrame:
    """Estimate each sensor's quantiles per device and for the fleet (null ``device_id``).

    A single pass builds a KLL sketch per group, and the device sketches are merged into the fleet
    sketch. At the default size, the rank error is at most about 0.15 percent.
    """
    group_cols = ["device_id", "sensor_type"]
    sketches = (
        readings.filter(is_included_in_stats(floor) & isnotnull("value"))
        .groupBy(*group_cols, partial_merge_key(readings))
        .agg(kll_sketch_agg_double("value", sketch_size).alias("sketch"))
        .groupingSets([group_cols, ["sensor_type"]], *group_cols)
        .agg(kll_merge_agg_double("sketch", sketch_size).alias("sketch"))
    )
    return sketches.select(
        *group_cols,
        kll_sketch_get_n_double("sketch").alias("readings"),
        *(
            kll_sketch_get_quantile_double("sketch", lit(percentile / 100)).alias(
                f"p{percentile}"
            )
            for percentile in percentiles
        ),
    )


def _intensity_bands(edges: tuple[float, float]) -> dict[str, Column]:
    value, (medium, high) = col("value"), edges
    return {
        "low_pct": value < medium,
        "medium_pct": (value >= medium) & (value < high),
        "high_pct": value >= high,
    }


def _proximity_bands(edges: tuple[float, float]) -> dict[str, Column]:
    value, (very_close, close) = col("value"), edges
    return {
        "very_close_pct": value <= very_close,
        "close_pct": (value > very_close) & (value <= close),
        "far_pct": value > close,
    }


def _band_percentages(
    bands: dict[str, Column], row_filter: Column, count_fn: Callable[[Column], Column]
) -> list[Column]:
    """Build aggregates for each band's percentage of the ``row_filter`` rows, or null if none."""
    return [
        try_divide(count_fn(row_filter & in_band) * 100.0, count_fn(row_filter)).alias(
            name
        )
        for name, in_band in bands.items()
    ]


def compute_intensity_shares(
    readings: DataFrame,
    floor: float = NOISE_FLOOR,
    keys: Sequence[str] = DEVICE_KEYS,
    edges: tuple[float, float] = INTENSITY_BIN_EDGES,
) -> DataFrame:
    """Compute the low, medium and high percentages of audible sound. Lower edges are inclusive."""
    share_exprs = _band_percentages(_intensity_bands(edges), lit(True), count_if)
    audible_df = readings.filter(is_audible(floor))
    return audible_df.groupBy(*keys).agg(count("*").alias("readings"), *share_exprs)


def compute_proximity_shares(
    readings: DataFrame,
    keys: Sequence[str] = DEVICE_KEYS,
    edges: tuple[float, float] = PROXIMITY_BIN_EDGES,
) -> DataFrame:
    """Compute the very close, close and far percentages of distance rows. Nulls match no band."""
    share_exprs = _band_percentages(_proximity_bands(edges), lit(True), count_if)
    distance_df = readings.filter(_is_distance())
    return distance_df.groupBy(*keys).agg(count("*").alias("readings"), *share_exprs)


def _hourly_sums(counts: DataFrame, floor: float, keys: Sequence[str]) -> DataFrame:
    """Sum audible sound per ``hour_of_day``, weighting each row by its reading count ``n``."""
    return (
        counts.filter(is_audible(floor))
        .groupBy(*keys, "hour_of_day")
        .agg(
            F.sum("n").alias("readings"), F.sum(col("value") * col("n")).alias("total")
        )
    )


def _hourly_means(sums: DataFrame) -> DataFrame:
    return sums.withColumn("mean_sound", col("total") / col("readings")).drop("total")


def hourly_profile(
    readings: DataFrame,
    floor: float = NOISE_FLOOR,
    keys: Sequence[str] = DEVICE_KEYS,
    fleet: bool = False,
) -> DataFrame:
    """Compute mean audible sound by hour of day across all dates. Empty hours are omitted.

    If ``fleet`` is true, add rows with a null ``device_id`` that aggregate all devices.
    """
    with_hour_df = readings.withColumns(
        {"hour_of_day": F.hour("event_ts"), "n": lit(1)}
    )
    sums = _hourly_sums(with_hour_df, floor, keys)
    if fleet:
        sums = (
            with_total_rows(sums, "device_id")
            .groupBy(*keys, "hour_of_day")
            .agg(F.sum("readings").alias("readings"), F.sum("total").alias("total"))
        )
    return _hourly_means(sums)


def find_peak_and_quiet_hours(
    profile: DataFrame, keys: Sequence[str] = DEVICE_KEYS
) -> DataFrame:
    """Find the loudest and quietest hours of an :func:`hourly_profile`, the earliest on ties.

    Means are treated as tied if they differ by no more than floating-point summation error.
    """
    mean = col("mean_sound")
    extremes = profile.groupBy(*keys).agg(
        collect_list(struct("hour_of_day", mean)).alias("hours"),
        F.max(mean).alias("peak_mean"),
        F.min(mean).alias("quiet_mean"),
    )

    def find_earliest_hour(target_col: str) -> Column:
        def is_tied(hour: Column) -> Column:
            return F.abs(
                hour["mean_sound"] - col(target_col)
            ) <= _ROUNDING_TOLERANCE * F.abs(target_col)

        return array_min(F.filter("hours", is_tied)["hour_of_day"])

    peak_hour = find_earliest_hour("peak_mean")
    quiet_hour = find_earliest_hour("quiet_mean")
    return extremes.select(
        *keys,
        peak_hour.alias("peak_hour"),
        "peak_mean",
        quiet_hour.alias("quiet_hour"),
        "quiet_mean",
    )


def _level_aggregates(value: Column) -> list[Column]:
    return [
        count(value).alias("readings"),
        avg(value).alias("mean_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def aggregate_hourly_levels(
    readings: DataFrame, floor: float = NOISE_FLOOR
) -> DataFrame:
    """Count all rows and aggregate the charted values per device, sensor and clock hour."""
    return (
        readings.withColumn("hour_start", bucket_start(col("event_ts"), "1 hour"))
        .groupBy("device_id", "sensor_type", "hour_start")
        .agg(
            count("*").alias("stored_rows"),
            *_level_aggregates(when(is_charted(floor), col("value"))),
        )
    )


def aggregate_minute_levels(readings: DataFrame) -> DataFrame:
    """Aggregate unfiltered values per device, sensor and event-time minute. Supports streaming."""
    return (
        readings.filter((_is_sound() | _is_distance()) & isnotnull("value"))
        .withColumn("minute_start", bucket_start(col("event_ts"), "1 minute"))
        .groupBy("device_id", "sensor_type", "minute_start")
        .agg(*_level_aggregates(col("value")))
    )


def count_hourly_values(
    readings: DataFrame, floor: float = NOISE_FLOOR, keys: Sequence[str] = DEVICE_KEYS
) -> DataFrame:
    """Return ``(*keys, sensor_type, hour_of_day, value, n)`` for readings used in statistics."""
    hour = F.hour("event_ts").alias("hour_of_day")
    return value_counts(
        readings.filter(is_included_in_stats(floor)), [*keys, "sensor_type", hour]
    )


class TrafficAnalysis:
    """Traffic metrics for a set of readings, derived from two small pre-aggregated DataFrames.

    Args:
        counts: materialized output of :func:`count_hourly_values`.
        blocks: output of :func:`~tallyflow.operators.correlation.pair_blocks`.
    """

    def __init__(
        self,
        counts: DataFrame,
        blocks: DataFrame,
        floor: float,
        keys: Sequence[str] = DEVICE_KEYS,
    ) -> None:
        self.counts = counts
        self.blocks = blocks
        self.floor = floor
        self.keys = keys
        group_cols = [*keys, "sensor_type"]
        self.distribution = Distribution.from_counts(
            merge_value_counts(counts, group_cols), group_cols
        )

    @classmethod
    def of(
        cls,
        readings: DataFrame,
        floor: float = NOISE_FLOOR,
        keys: Sequence[str] = DEVICE_KEYS,
    ) -> TrafficAnalysis:
        """Analyse ``readings`` per key, or as a single group if ``keys`` is empty."""
        counts = materialize(count_hourly_values(readings, floor, keys))
        return cls(counts, pair_blocks(readings, keys=keys), floor, keys)

    def statistics(self) -> DataFrame:
        """Return each sensor's count, mean, median, standard deviation, minimum and maximum."""
        return self.distribution.describe()

    def histograms(self) -> DataFrame:
        """Return an equal-width histogram of each sensor's values."""
        return self.distribution.histogram()

    def band_shares(self) -> DataFrame:
        """Return the percentage of readings in each intensity and proximity band."""
        return self.counts.groupBy(*self.keys).agg(
            *_band_percentages(
                _intensity_bands(INTENSITY_BIN_EDGES),
                is_audible(self.floor),
                count_where,
            ),
            *_band_percentages(
                _proximity_bands(PROXIMITY_BIN_EDGES), _is_distance(), count_where
            ),
        )

    def hourly_profile(self) -> DataFrame:
        """Return mean audible sound by hour of day."""
        return _hourly_means(_hourly_sums(self.counts, self.floor, self.keys))

    def correlation(self) -> DataFrame:
        """Return the pair count and Pearson correlation of unfiltered sound and distance."""
        return pearson_correlation(merge_blocks(self.blocks, self.keys), self.keys)

    def summary(self) -> DataFrame:
        """Return one wide row per key with readings. Missing metrics are null, missing counts 0."""
        keys = list(self.keys)

        def pivot_sensor_stats(prefix: str, is_sensor: Column) -> list[Column]:
            stat_exprs = (
                F.max(when(is_sensor, col(f"{stat}_value"))).alias(f"{prefix}_{stat}")
                for stat in _STAT_NAMES
            )
            return [
                F.max(when(is_sensor, col("readings"))).alias(f"{prefix}_count"),
                *stat_exprs,
            ]

        sensor_exprs = [
            *pivot_sensor_stats("sound", _is_sound()),
            *pivot_sensor_stats("distance", _is_distance()),
        ]
        metric_dfs = [
            self.statistics().groupBy(*keys).agg(*sensor_exprs),
            self.band_shares(),
            find_peak_and_quiet_hours(self.hourly_profile(), keys).drop(
                "peak_mean", "quiet_mean"
            ),
            self.correlation().drop("pairs"),
        ]
        union_df = metric_dfs[0]
        for metric_df in metric_dfs[1:]:
            union_df = union_df.unionByName(metric_df, allowMissingColumns=True)
        metric_exprs = (
            F.max(name).alias(name) for name in union_df.columns if name not in keys
        )
        return (
            union_df.groupBy(*keys)
            .agg(*metric_exprs)
            .fillna(0, ["sound_count", "distance_count"])
        )
