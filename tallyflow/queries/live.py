"""Queries that run a live sensor view over all available input and return its final state."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tallyflow.session import new_work_path
from tallyflow.sources.tables import stream_table
from tallyflow.sources.topics import Topic, get_sensor_topic, get_volume_topic
from tallyflow.streaming.aggregates import CurrentValues, MessageCounts, MinuteLevels
from tallyflow.streaming.buffers import NoiseMonitor, TrafficMonitor, WideTrafficMonitor
from tallyflow.streaming.correlation import LiveCorrelation
from tallyflow.streaming.episodes import BreachLog
from tallyflow.streaming.fan_out import TrafficFanOut
from tallyflow.streaming.refresh import RefreshedTrafficReport
from tallyflow.streaming.runner import AVAILABLE_NOW, await_queries

_View = TypeVar("_View")
_POSITION = ("place", "kafka_partition", "kafka_offset")


def _run_view_to_completion(
    spark: SparkSession,
    view_type: type[_View],
    source: Topic | DataFrame,
    **options: bool,
) -> _View:
    """Create a view with default settings and return it once it has consumed all of ``source``."""
    view = view_type(spark, new_work_path(spark, "live"))
    await_queries(view.start(source, AVAILABLE_NOW, **options))
    return view


def _stream_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "sensor_readings")


def noise_live_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the breaches in each device's last 500 volume readings."""
    return _run_view_to_completion(
        spark, NoiseMonitor, get_volume_topic(data_dir)
    ).read()


def live_volume_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's last 500 volume readings."""
    buffers_df = _run_view_to_completion(
        spark, NoiseMonitor, get_volume_topic(data_dir), buffers_only=True
    ).buffers()
    return buffers_df.select("device_id", *_POSITION, "logged_at", "volume")


def live_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all open and closed breach episodes on the volume topic."""
    return _run_view_to_completion(spark, BreachLog, get_volume_topic(data_dir)).read()


def traffic_live_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's current values, rolling means and message count."""
    return _run_view_to_completion(
        spark, TrafficMonitor, get_sensor_topic(data_dir)
    ).read()


def live_sensor_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 60 readings per device and sensor."""
    buffers_df = _run_view_to_completion(
        spark, TrafficMonitor, get_sensor_topic(data_dir), buffers_only=True
    ).buffers()
    return buffers_df.select("device_id", "sensor_type", *_POSITION, "value")


def traffic_live_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's last 60 messages in wide format, with both channels forward-filled."""
    return _run_view_to_completion(
        spark, WideTrafficMonitor, get_sensor_topic(data_dir)
    ).read()


def live_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently received value and its arrival time per device and sensor."""
    return _run_view_to_completion(
        spark, CurrentValues, get_sensor_topic(data_dir)
    ).read()


def live_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted messages per device and sensor, from the start of the topic."""
    return _run_view_to_completion(
        spark, MessageCounts, get_sensor_topic(data_dir)
    ).read()


def traffic_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-partition progress of the store and live view consumers on the same topic."""
    consumers = TrafficFanOut(
        spark, get_sensor_topic(data_dir), new_work_path(spark, "fan-out")
    )
    await_queries(*consumers.start(AVAILABLE_NOW).values())
    return consumers.progress()


def live_minute_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sound and distance levels per device in one-minute event-time windows."""
    return _run_view_to_completion(
        spark, MinuteLevels, _stream_sensor_readings(spark, data_dir)
    ).read()


def live_sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's running sound-distance correlation over all readings."""
    return _run_view_to_completion(
        spark, LiveCorrelation, _stream_sensor_readings(spark, data_dir)
    ).read()


def traffic_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's statistics over the 24 hours before the latest reading arrived."""
    stats_df = _run_view_to_completion(
        spark, RefreshedTrafficReport, _stream_sensor_readings(spark, data_dir)
    ).read()
    key_cols = ("device_id", "sensor_type", "as_of")
    return stats_df.select(*key_cols, *stats_df.drop(*key_cols).columns)
