"""End-to-end noise and traffic pipelines: producer, topic, writer, store and report.

Each run incrementally ingests the data that arrived since the last run in the same folder, then
reports on all stored data. Each stage resumes from its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyflow.operators.breaches import breach_summary
from tallyflow.operators.lines import to_captured_lines, samples_to_lines
from tallyflow.operators.noise import get_time_order_columns
from tallyflow.operators.traffic import aggregate_hourly_levels
from tallyflow.sensors import BREACH_THRESHOLD, NOISE_FLOOR
from tallyflow.sources.stores import sensor_store, volume_store
from tallyflow.sources.topics import Topic
from tallyflow.streaming.producers import publish_sensors, publish_volumes
from tallyflow.streaming.runner import AVAILABLE_NOW, await_queries
from tallyflow.streaming.writers import store_readings, store_volumes


def run_noise_pipeline(
    lines: DataFrame, topic: Topic, folder: str, threshold: float = BREACH_THRESHOLD
) -> DataFrame:
    """Ingest a stream of captured serial lines and return each device's breach summary."""
    spark = lines.sparkSession
    store = volume_store(f"{folder}/readings")
    producer_paths = (f"{folder}/rejected_lines", f"{folder}/checkpoints/producer")
    await_queries(*publish_volumes(lines, topic, *producer_paths, AVAILABLE_NOW))
    await_queries(
        store_volumes(
            spark, topic, store.path, *_get_writer_paths(folder), AVAILABLE_NOW
        )
    )
    readings = store.read(spark)
    return breach_summary(readings, threshold, order=get_time_order_columns(readings))


def run_traffic_pipeline(
    samples: DataFrame, topic: Topic, folder: str, floor: float = NOISE_FLOOR
) -> DataFrame:
    """Ingest a stream of raw board samples and return hourly levels per device and sensor."""
    spark = samples.sparkSession
    store = sensor_store(f"{folder}/readings")
    lines = to_captured_lines(samples_to_lines(samples))
    await_queries(
        publish_sensors(lines, topic, f"{folder}/checkpoints/producer", AVAILABLE_NOW)
    )
    await_queries(
        store_readings(
            spark, topic, store.path, *_get_writer_paths(folder), AVAILABLE_NOW
        )
    )
    return aggregate_hourly_levels(store.read(spark), floor)


def _get_writer_paths(folder: str) -> tuple[str, str]:
    return f"{folder}/rejected_messages", f"{folder}/checkpoints/writer"
