"""Forecast each room's hourly mean volume.

A fleet-wide weekly profile is the baseline. A per-room ridge regression on the residuals then fits
an intercept, a scale for that profile, a daily phase shift and a weekend effect. Rooms and hours
with little history are shrunk towards the fleet, and an unseen room falls back to the baseline.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    sin,
    weekday,
)

from tallyflow.functions.times import bucket_start
from tallyflow.operators.regression import GroupedRidge
from tallyflow.sensors import VOLUME_CEILING

_DAYS, _WORKDAYS, _HOURS = 7, 5, 24
# Shrinkage strength: the number of observed hours that moves an estimate halfway from its prior.
_HOUR_DAMPING = 3.0
_WEEKDAY_DAMPING = 50.0
_ROOM_DAMPING = 4.0


def hourly_volumes(readings: DataFrame) -> DataFrame:
    """Aggregate non-null volumes to ``(device_id, hour_start, readings, actual_volume)``."""
    return (
        readings.filter(isnotnull("volume"))
        .withColumn("hour_start", bucket_start(col("read_at"), "1 hour"))
        .groupBy("device_id", "hour_start")
        .agg(F.count("*").alias("readings"), avg("volume").alias("actual_volume"))
    )


@dataclass(frozen=True)
class NoiseForecast:
    """The training ``mean``, the 168-hour fleet profile ``week``, and per-room coefficients."""

    mean: float
    week: list[float]
    rooms: DataFrame

    @classmethod
    def fit(cls, hourly_df: DataFrame) -> NoiseForecast:
        """Fit the model to the output of :func:`hourly_volumes`, weighting all hours equally."""
        totals, counts = np.zeros((2, _DAYS, _HOURS))
        # Safe to collect: one row per hour of the week, regardless of the number of rooms or weeks.
        grouped = hourly_df.groupBy(weekday("hour_start"), F.hour("hour_start"))
        for day, hour, total, count in grouped.agg(
            F.sum("actual_volume"), F.count("*")
        ).collect():
            totals[day, hour], counts[day, hour] = total, count
        mean = float(totals.sum() / max(counts.sum(), 1))
        weekly_profile = _fit_weekly_profile(totals, counts, mean)
        residual = col("actual_volume") - _fleet_baseline(weekly_profile)
        ridge = GroupedRidge(
            _room_features(weekly_profile), residual, lit(1.0), _ROOM_DAMPING
        )
        return cls(mean, weekly_profile, ridge.fit(hourly_df, ["device_id"]))

    def predict(self, hourly_df: DataFrame) -> DataFrame:
        """Add ``predicted_volume`` to rows with ``device_id`` and ``hour_start``."""
        correction = sum(col(name) * x for name, x in _room_features(self.week).items())
        volume = _fleet_baseline(self.week) + coalesce(correction, lit(0.0))
        clamped_volume = greatest(lit(0.0), least(volume, lit(float(VOLUME_CEILING))))
        joined_df = hourly_df.join(self.rooms, "device_id", "left")
        return joined_df.select(
            *hourly_df.columns, clamped_volume.alias("predicted_volume")
        )


def _fit_weekly_profile(
    totals: np.ndarray, counts: np.ndarray, mean: float
) -> list[float]:
    """Refine the mean hierarchically: by hour of day, by workday or weekend, then by weekday."""

    def smooth_hourly_sums(by_day_and_hour: np.ndarray) -> np.ndarray:
        by_hour = by_day_and_hour.sum(axis=0)
        return by_hour + (np.roll(by_hour, 1) + np.roll(by_hour, -1)) / 2

    def estimate_hourly_means(days: slice, prior: np.ndarray | float) -> np.ndarray:
        weight = smooth_hourly_sums(counts[days]) + _HOUR_DAMPING
        return (smooth_hourly_sums(totals[days]) + _HOUR_DAMPING * prior) / weight

    daily_profile = estimate_hourly_means(slice(None), mean)
    by_day_type = np.empty_like(totals)
    for days in (slice(_WORKDAYS), slice(_WORKDAYS, None)):
        by_day_type[days] = estimate_hourly_means(days, daily_profile)
    return (
        ((totals + _WEEKDAY_DAMPING * by_day_type) / (counts + _WEEKDAY_DAMPING))
        .ravel()
        .tolist()
    )


def _fleet_baseline(profile: list[float]) -> Column:
    return get(
        lit(np.array(profile)), weekday("hour_start") * _HOURS + F.hour("hour_start")
    )


def _room_features(profile: list[float]) -> dict[str, Column]:
    """Build features scaled by expected variation across rooms, as they share one ridge penalty."""
    angle = F.hour("hour_start") * (2 * math.pi / _HOURS)
    return {
        "level": lit(1.0),
        "strength": (_fleet_baseline(profile) - float(np.mean(profile)))
        / (2 * float(np.std(profile)) + 1),
        "morning": sin(angle) / 2,
        "midnight": cos(angle) / 2,
        "weekend": (weekday("hour_start") >= _WORKDAYS).cast("double") / 2,
    }
