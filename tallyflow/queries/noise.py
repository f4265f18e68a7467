"""Queries over the stored noise readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators import breaches, noise
from tallyflow.plans.backtests import backtest_noise
from tallyflow.plans.noise_history import (
    run_daily_breaches,
    run_noise_report,
    run_range_export,
)
from tallyflow.plans.store_upkeep import remove_replays
from tallyflow.session import new_work_path
from tallyflow.sources.database import (
    VOLUME_READINGS_COLUMNS,
    DatabaseTable,
    embedded_url,
)
from tallyflow.sources.tables import read_table, table_path

# Pin the jobs' time arguments so that query results are reproducible.
NOW = datetime(2025, 4, 15)
REPORT_WEEK = (datetime(2025, 4, 7), datetime(2025, 4, 14))
HELD_OUT_FROM = datetime(2025, 4, 14)
SWEPT_THRESHOLDS = (500, 600, 700, 800, 900, 1000, 1020)

# Spark config key for the database URL used by readings_database_load.
DATABASE_URL = "spark.tallyflow.database.url"


def _read_volume_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "volume_readings")


def _get_store_path(data_dir: str) -> str:
    return table_path(data_dir, "volume_readings")


def noise_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's breach count, duration and percentage of time in breach for the report week."""
    return run_noise_report(spark, _get_store_path(data_dir), *REPORT_WEEK, NOW)


def volume_range_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report week's readings to CSV as a single time series and return them."""
    return run_range_export(
        spark, _get_store_path(data_dir), *REPORT_WEEK, new_work_path(spark, "export")
    )


def daily_breach_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of breach statistics per device and day."""
    return run_daily_breaches(
        spark, _get_store_path(data_dir), new_work_path(spark, "daily-breaches")
    )


def readings_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all readings to a SQL database and read back those in the report week.

    If ``spark.tallyflow.database.url`` is not set, a local session uses an embedded database.
    """
    if url := spark.conf.get(DATABASE_URL, None):
        table = DatabaseTable(url, "volume_readings", ["reading_id"])
    else:
        # Limit connections: more writers only add lock contention in an embedded database.
        url = embedded_url(spark, new_work_path(spark, "database"))
        table = DatabaseTable(url, "volume_readings", ["reading_id"], connections=2)
    table.create(spark, VOLUME_READINGS_COLUMNS)
    table.append(_read_volume_readings(spark, data_dir))
    return table.read_between(spark, "read_at", *REPORT_WEEK)


def volume_replay_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings, linking each duplicate caused by a writer restart to its original."""
    return remove_replays(
        spark, _get_store_path(data_dir), new_work_path(spark, "replays")
    )


def label_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading with above-threshold and threshold-crossing flags and a run number."""
    return breaches.label_runs(_read_volume_readings(spark, data_dir)).drop(
        "read_at", "volume"
    )


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each breach episode with its start, end, duration and peak volume."""
    return breaches.breach_episodes(_read_volume_readings(spark, data_dir))


def breach_summary_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute breach statistics over the whole table as a single time series."""
    return breaches.breach_summary(_read_volume_readings(spark, data_dir), keys=())


def breach_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's breach statistics at each of seven thresholds."""
    return breaches.threshold_sweep(
        _read_volume_readings(spark, data_dir), SWEPT_THRESHOLDS
    ).drop("span_us")


def recording_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recording gaps longer than a minute and flag those counted as breach time."""
    return breaches.find_recording_gaps(_read_volume_readings(spark, data_dir))


def noise_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume statistics per device, day of week and hour of day."""
    return noise.build_weekly_profile(_read_volume_readings(spark, data_dir))


def volume_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the readings to one chart point per device and minute."""
    return noise.downsample_by_minute(_read_volume_readings(spark, data_dir))


def noise_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day's hourly volumes with forecasts from a model trained on earlier days."""
    work_dir = new_work_path(spark, "backtest")
    return backtest_noise(
        _read_volume_readings(spark, data_dir), HELD_OUT_FROM, work_dir
    )["predictions"]
