"""Exact statistics from value counts.

Readings are first aggregated to one row per group and distinct value, mostly map-side before the
shuffle. The median is then derived from a cumulative count over that table, so no task holds a
group's values in memory, regardless of their cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from tallyflow.operators.series import SlicedSeries, series_aggregate, running_sum
from tallyflow.session import materialize

HISTOGRAM_BINS = 30


def value_counts(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Count occurrences of each ``value`` per group, including null, as ``(*keys, value, n)``."""
    return df.groupBy(*keys, "value").agg(count("*").alias("n"))


def merge_value_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum partial value counts by group and value."""
    return counts_df.groupBy(*keys, "value").agg(F.sum("n").alias("n"))


def with_total_rows(df: DataFrame, key: str) -> DataFrame:
    """Duplicate each row with a null ``key``, so that grouping by it also gives a grand total."""
    return df.withColumn(key, explode(array(key, lit(None))))


def count_where(condition: Column) -> Column:
    """Return an aggregate over value counts that counts the readings matching ``condition``."""
    return F.sum(when(condition, col("n")).otherwise(0))


@dataclass(frozen=True)
class Distribution:
    """Materialized value counts for each group, ordered by value."""

    series: SlicedSeries

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Distribution:
        """Build the distribution of the ``value`` column for each group in ``df``."""
        return cls.from_counts(value_counts(df, keys), keys)

    @classmethod
    def from_counts(cls, counts_df: DataFrame, keys: Sequence[str]) -> Distribution:
        """Build a distribution from the output of :func:`value_counts`."""
        counts_df = counts_df.withColumn("value", col("value").cast("double"))
        return cls(SlicedSeries.of(materialize(counts_df), keys, ["value"]))

    def describe(self, *extra_aggs: Column) -> DataFrame:
        """Compute count, mean, interpolated median, sample stddev, min and max per group.

        ``readings`` includes nulls; the other statistics ignore them and are null where undefined.
        ``extra_aggs`` are additional aggregates over ``value`` and ``n``.
        """
        value, n = col("value"), col("n")
        non_null_count = when(value.isNotNull(), n)
        ranked_df = self.series.add(
            rank=running_sum(non_null_count),
            known=series_aggregate(F.sum, non_null_count),
            total=series_aggregate(F.sum, value * n),
        ).to_df()
        rank = col("rank")
        non_null_total = col("known")
        mean = col("total") / non_null_total
        median_low = F.min(when(2 * rank >= non_null_total, value))
        median_high = F.min(when(2 * rank > non_null_total, value))
        sum_of_squares = F.sum(n * (value - mean) * (value - mean))
        stats_df = ranked_df.groupBy(*self.series.keys).agg(
            F.sum(n).alias("readings"),
            F.max(mean).alias("mean_value"),
            (median_low / 2 + median_high / 2).alias("median_value"),
            sqrt(try_divide(sum_of_squares, F.max(non_null_total) - 1)).alias(
                "stddev_value"
            ),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *extra_aggs,
        )
        return stats_df.filter(col("readings").isNotNull())

    def histogram(self, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Count readings in ``num_bins`` equal-width bins between each group's min and max.

        Empty bins are omitted. A value on a bin edge goes to the upper bin, and the maximum to the
        last bin. A group with a single distinct value uses bin 1.
        """
        value = col("value")
        low = col("low")
        high = col("high")
        bounds_df = self.series.add(
            low=series_aggregate(F.min, value), high=series_aggregate(F.max, value)
        ).to_df()
        bin_index = floor(try_divide(num_bins * (value - low), high - low))
        bin_no = least(coalesce(bin_index, lit(0)) + 1, lit(num_bins)).cast("int")
        return (
            bounds_df.filter(value.isNotNull())
            .groupBy(*self.series.keys, low, high, bin_no.alias("bin_no"))
            .agg(F.sum("n").alias("readings"))
            .select(
                *self.series.keys,
                "bin_no",
                (low + (col("bin_no") - 1) * (high - low) / num_bins).alias("bin_low"),
                (low + col("bin_no") * (high - low) / num_bins).alias("bin_high"),
                "readings",
            )
        )
