"""Threshold breach detection for time series of ``volume`` readings.

A breach is a maximal run of consecutive readings strictly above the threshold. It lasts from its
first to its last reading, so a single-reading spike has duration 0. A null volume ends a run; a gap
in the recording does not.

``keys`` are the columns that identify a series; if empty, the whole table is one series. ``order``
lists the sort columns within a series, starting with the time column.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, stack, when

from tallyflow.functions.numbers import percent
from tallyflow.functions.times import to_micros
from tallyflow.operators.series import SlicedSeries, previous_row
from tallyflow.sensors import BREACH_THRESHOLD, DEVICE_KEYS

TIME_ORDER = ("read_at", "reading_id")


def is_above(threshold: float, volume_col: str = "volume") -> Column:
    """Return whether a reading exceeds the threshold. The result is never null."""
    return coalesce(col(volume_col) > threshold, lit(False))


def is_breach_start(threshold: float) -> Column:
    """Return whether a reading starts a breach, given the previous row in ``before``."""
    return is_above(threshold) & ~is_above(threshold, "before.volume")


def _step_micros(time_col: str) -> Column:
    return to_micros(col(time_col) - col("before")[time_col])


def _micros_or_zero(interval: Column) -> Column:
    return coalesce(to_micros(interval), lit(0))


def _stays_above(threshold: float) -> Column:
    return is_above(threshold) & is_above(threshold, "before.volume")


def _breach_terms(
    threshold: float, time_col: str, suffix: str = ""
) -> dict[str, Column]:
    """Return the per-row increments that sum to the breach count and total breach duration."""
    return {
        f"breaches{suffix}": is_breach_start(threshold).cast("int"),
        f"breach_us{suffix}": when(_stays_above(threshold), _step_micros(time_col)),
    }


def _with_breach_pct(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn("breach_pct", percent(col("breach_us"), col("span_us")))


def breach_summary(
    readings: DataFrame,
    threshold: float = BREACH_THRESHOLD,
    keys: Sequence[str] = DEVICE_KEYS,
    order: Sequence[str] = TIME_ORDER,
    short: bool = False,
) -> DataFrame:
    """Compute reading count, breach count, breach duration and percent of time in breach per series.

    Set ``short`` when every series fits in one task, to skip the check for oversized series.
    """
    time_col = order[0]
    terms = {
        "readings": lit(1),
        **_breach_terms(threshold, time_col),
        "span_us": _step_micros(time_col),
    }
    totals_df = SlicedSeries.of(readings, keys, order, short).sum_steps(
        [time_col, "volume"], **terms
    )
    return _with_breach_pct(totals_df)


def threshold_sweep(
    readings: DataFrame,
    thresholds: Sequence[int],
    keys: Sequence[str] = DEVICE_KEYS,
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Compute breach metrics for each series and threshold, using a single sort."""
    time_col = order[0]
    terms = {"span_us": _step_micros(time_col)}
    stack_args = []
    for index, threshold in enumerate(thresholds):
        threshold_terms = _breach_terms(threshold, time_col, suffix=f"_{index}")
        terms |= threshold_terms
        stack_args += [lit(threshold), *threshold_terms]
    totals_df = SlicedSeries.of(readings, keys, order).sum_steps(
        [time_col, "volume"], **terms
    )
    stacked = stack(lit(len(thresholds)), *stack_args).alias(
        "threshold", "breaches", "breach_us"
    )
    return _with_breach_pct(totals_df.select(*keys, stacked, "span_us"))


def label_runs(
    readings: DataFrame,
    threshold: float = BREACH_THRESHOLD,
    keys: Sequence[str] = DEVICE_KEYS,
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Add ``is_above``, ``is_change`` (also true for a series' first reading) and ``run_no``."""
    is_change = isnull("before") | (
        is_above(threshold) != is_above(threshold, "before.volume")
    )
    runs = SlicedSeries.of(readings, keys, order).add_steps(
        ["volume"], run_no=is_change.cast("int")
    )
    flags = (is_above(threshold).alias("is_above"), is_change.alias("is_change"))
    return runs.to_df().select(*readings.columns, *flags, "run_no")


def breach_episodes(
    readings: DataFrame,
    threshold: float = BREACH_THRESHOLD,
    keys: Sequence[str] = DEVICE_KEYS,
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Return one row per breach with its start, end, duration, reading count and peak volume.

    Breaches are numbered from 1 within each series.
    """
    time_col = order[0]
    return (
        _assign_episode_numbers(readings, threshold, keys, order)
        .filter(is_above(threshold))
        .groupBy(*keys, "episode_no")
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            to_micros(F.max(time_col) - F.min(time_col)).alias("duration_us"),
            count("*").alias("readings"),
            F.max("volume").alias("peak_volume"),
        )
    )


def _assign_episode_numbers(
    readings: DataFrame, threshold: float, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``episode_no``, the running count of breach starts up to and including each reading."""
    start_flag = is_breach_start(threshold).cast("int")
    return (
        SlicedSeries.of(readings, keys, order)
        .add_steps(["volume"], episode_no=start_flag)
        .to_df()
    )


def daily_breach_summary(
    readings: DataFrame,
    threshold: float = BREACH_THRESHOLD,
    keys: Sequence[str] = DEVICE_KEYS,
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Compute breach metrics and the longest breach per series and date.

    A breach that spans midnight is split in two.
    """
    timestamp = col(order[0])
    daily_keys = [*keys, "reading_date"]
    breach_ts = when(is_above(threshold), timestamp)
    dated_df = readings.withColumn("reading_date", timestamp.cast("date"))
    episodes = (
        _assign_episode_numbers(dated_df, threshold, daily_keys, order)
        .groupBy(*daily_keys, "episode_no")
        .agg(
            count("*").alias("readings"),
            F.min(timestamp).alias("first_at"),
            F.max(timestamp).alias("last_at"),
            (F.max(breach_ts) - F.min(breach_ts)).alias("length"),
        )
    )
    breach_us = _micros_or_zero(F.sum("length"))
    return episodes.groupBy(*daily_keys).agg(
        F.sum("readings").alias("readings"),
        count("length").alias("breaches"),
        breach_us.alias("breach_us"),
        _micros_or_zero(F.max("length")).alias("longest_us"),
        percent(breach_us, to_micros(F.max("last_at") - F.min("first_at"))).alias(
            "breach_pct"
        ),
    )


def find_recording_gaps(
    readings: DataFrame,
    longer_than: timedelta = timedelta(seconds=60),
    threshold: float = BREACH_THRESHOLD,
    keys: Sequence[str] = DEVICE_KEYS,
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Return the gaps between consecutive readings that exceed ``longer_than``.

    ``inside_breach`` flags gaps that count towards breach duration.
    """
    time_col = order[0]
    return (
        SlicedSeries.of(readings, keys, order)
        .add(before=previous_row(time_col, "volume"))
        .to_df()
        .select(
            *keys,
            col("before")[time_col].alias("gap_start"),
            col(time_col).alias("gap_end"),
            _step_micros(time_col).alias("gap_us"),
            _stays_above(threshold).alias("inside_breach"),
        )
        .filter(col("gap_us") > longer_than // timedelta(microseconds=1))
    )
