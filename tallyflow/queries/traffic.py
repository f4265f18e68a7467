"""Queries over the stored traffic readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators import calibration, correlation, history, store_health, traffic
from tallyflow.operators.time_ranges import filter_last_hours
from tallyflow.plans.store_upkeep import compact
from tallyflow.plans.traffic_history import run_traffic_report
from tallyflow.session import new_work_path
from tallyflow.sources.tables import read_table, table_path

# Pin the reference time passed to the jobs so that query results are reproducible.
NOW = datetime(2025, 4, 15)
NEWEST_ROWS = 50_000


def _read_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def _get_store_path(data_dir: str) -> str:
    return table_path(data_dir, "sensor_readings")


def traffic_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-device statistics, band shares, peak hours and correlation for the last 24 hours."""
    output_dir = new_work_path(spark, "traffic-report")
    return run_traffic_report(spark, _get_store_path(data_dir), output_dir, NOW)[
        "summary"
    ]


def fleet_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-hour traffic summary as one row, treating all devices as a single device."""
    recent_df = filter_last_hours(_read_sensor_readings(spark, data_dir), NOW)
    return traffic.TrafficAnalysis.of(recent_df, keys=()).summary()


def sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's count, mean, median, stddev, min and max, per device and fleet-wide."""
    return traffic.build_sensor_distribution(
        _read_sensor_readings(spark, data_dir), fleet=True
    ).describe()


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's median and upper quantiles, per device and fleet-wide."""
    return traffic.approx_quantiles(_read_sensor_readings(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-device histograms of sound and distance values with 30 equal-width bins."""
    return traffic.build_sensor_distribution(
        _read_sensor_readings(spark, data_dir)
    ).histogram()


def lookback_preset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide statistics for each lookback preset."""
    return traffic.compute_lookback_stats(_read_sensor_readings(spark, data_dir), NOW)


def noise_floor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-device sound statistics for each noise floor threshold."""
    return traffic.sweep_noise_floors(_read_sensor_readings(spark, data_dir))


def intensity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of low, medium and high traffic readings per device."""
    return traffic.compute_intensity_shares(_read_sensor_readings(spark, data_dir))


def proximity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of very close, close and far readings per device."""
    return traffic.compute_proximity_shares(_read_sensor_readings(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sound level per device and hour of day."""
    return traffic.hourly_profile(_read_sensor_readings(spark, data_dir))


def peak_and_quiet_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the loudest and quietest hour of day, per device and fleet-wide."""
    profile_df = traffic.hourly_profile(
        _read_sensor_readings(spark, data_dir), fleet=True
    )
    return traffic.find_peak_and_quiet_hours(profile_df)


def align_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sound and distance readings on device and event time truncated to the second."""
    pairs_df = correlation.align_sensors(_read_sensor_readings(spark, data_dir))
    return pairs_df.withColumnRenamed("bucket_start", "second_start")


def align_sensors_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sound reading to the distance reading nearest in time, within one second."""
    return correlation.align_nearest(_read_sensor_readings(spark, data_dir))


def sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between sound and distance, per device and fleet-wide."""
    return correlation.sensor_correlation(
        _read_sensor_readings(spark, data_dir), fleet=True
    )


def sensor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-device time series of audible sound and all distance readings for charting."""
    return history.sensor_series(_read_sensor_readings(spark, data_dir))


def newest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50,000 readings by event time."""
    latest_df = history.latest_n_rows(
        _read_sensor_readings(spark, data_dir), NEWEST_ROWS
    )
    return latest_df.select("place", "device_id", "sensor_type", "event_ts", "value")


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings in wide format, forward-filling sound and distance per device."""
    return history.forward_fill(_read_sensor_readings(spark, data_dir))


def last_n_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 60 readings per device and sensor."""
    return history.latest_n_per_sensor(_read_sensor_readings(spark, data_dir))


def recent_sensor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of the latest 60 readings per device and sensor."""
    return history.recent_means(_read_sensor_readings(spark, data_dir))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with a 60-row rolling mean per device and sensor."""
    return history.rolling_mean(_read_sensor_readings(spark, data_dir))


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sound and distance values for each device."""
    return history.latest_values(_read_sensor_readings(spark, data_dir))


def daily_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, null, late and future-dated readings per device, sensor type and day."""
    return store_health.count_daily_readings(_read_sensor_readings(spark, data_dir))


def sensor_store_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store, deduplicating to one row per message."""
    return compact(spark, _get_store_path(data_dir), new_work_path(spark, "compacted"))


def fitted_intensity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit low, medium and high sound intensity bands for each device."""
    return calibration.fit_intensity_bands(_read_sensor_readings(spark, data_dir))


def fitted_noise_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the noise floor (background sound level) for each device."""
    return calibration.fit_noise_floor(_read_sensor_readings(spark, data_dir))
