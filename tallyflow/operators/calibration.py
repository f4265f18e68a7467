"""Sound thresholds fitted per device, since the sensor boards are not calibrated.

Both fits iterate over a device's value counts rather than its raw readings. The counts are shuffled
once, and each iteration adds a window over the same sorted rows. Iterations after convergence are
no-ops, so the query plan needs no intermediate convergence check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    first,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from tallyflow.operators.distributions import Distribution, count_where
from tallyflow.operators.series import SlicedSeries, series_aggregate
from tallyflow.operators.traffic import is_audible
from tallyflow.sensors import NOISE_FLOOR, DEVICE_KEYS, SOUND

# Initial k-means centroids. Their midpoints are the fixed band boundaries, 70 and 85.
INITIAL_CENTROIDS = {"low": 62.5, "medium": 77.5, "high": 92.5}

# Values up to this far above the cutoff are kept, so rounding errors cannot affect the result.
_TOLERANCE = 1e-6


def fit_intensity_bands(
    readings: DataFrame,
    floor: float = NOISE_FLOOR,
    keys: Sequence[str] = DEVICE_KEYS,
    iterations: int = 20,
) -> DataFrame:
    """Cluster audible sound readings with k-means and return ``(*keys, band, centre, readings)``.

    A value on a boundary is assigned to the upper band, and an empty band keeps its centroid.
    """
    value = col("value")
    n = col("n")
    band = col("band")
    low, medium, high = map(col, INITIAL_CENTROIDS)
    lower_boundary = (low + medium) / 2
    upper_boundary = (medium + high) / 2
    nearest_band = (
        when(value < lower_boundary, 0).when(value < upper_boundary, 1).otherwise(2)
    )
    band_aggs, new_centroids = {}, {}
    for index, name in enumerate(INITIAL_CENTROIDS):
        band_aggs[f"{name}_sum"] = series_aggregate(
            F.sum, when(band == index, value * n)
        )
        band_aggs[f"{name}_count"] = series_aggregate(F.sum, when(band == index, n))
        new_centroids[name] = coalesce(col(f"{name}_sum") / col(f"{name}_count"), name)

    series = Distribution.of(readings.filter(is_audible(floor)), keys).series
    series = series.with_columns(
        **{name: lit(centroid) for name, centroid in INITIAL_CENTROIDS.items()}
    )
    for _ in range(iterations):
        series = (
            series.with_columns(band=nearest_band)
            .add(**band_aggs)
            .with_columns(**new_centroids)
            .settled()
        )

    bands = (
        struct(
            lit(name).alias("band"),
            first(name).alias("centre"),
            count_where(band == index).alias("readings"),
        )
        for index, name in enumerate(INITIAL_CENTROIDS)
    )
    fitted_df = series.to_df().groupBy(*keys).agg(array(*bands).alias("bands"))
    return fitted_df.select(*keys, inline("bands"))


def fit_noise_floor(
    readings: DataFrame,
    keys: Sequence[str] = DEVICE_KEYS,
    deviations: float = 2.0,
    iterations: int = 10,
) -> DataFrame:
    """Estimate the background sound level by iterative sigma clipping of values above the mean.

    Returns the initial reading count, the number of readings ``kept``, and the mean, standard
    deviation and maximum of the kept readings.
    """
    value, kept = col("value"), col("kept")
    mean = col("kept_sum") / col("kept_count")

    def with_mean(series: SlicedSeries) -> SlicedSeries:
        return series.add(
            kept_sum=series_aggregate(F.sum, value * kept),
            kept_count=series_aggregate(F.sum, kept),
        )

    def stddev(sum_of_squares: Column, count: Column) -> Column:
        return sqrt(sum_of_squares / count)

    squared_deviation = kept * (value - mean) * (value - mean)
    cutoff = mean + deviations * stddev(col("squares"), col("kept_count"))
    sound_df = readings.filter((col("sensor_type") == SOUND) & value.isNotNull())
    series = Distribution.of(sound_df, keys).series.with_columns(kept=col("n"))
    for _ in range(iterations):
        series = with_mean(series).add(
            squares=series_aggregate(F.sum, squared_deviation)
        )
        series = series.with_columns(
            kept=when(value - cutoff <= _TOLERANCE, kept)
        ).settled()

    return (
        with_mean(series)
        .to_df()
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("readings"),
            F.sum(kept).alias("kept"),
            first(mean).alias("floor_mean"),
            stddev(F.sum(squared_deviation), F.sum(kept)).alias("floor_stddev"),
            F.max(when(kept.isNotNull(), value)).alias("floor_max"),
        )
    )
