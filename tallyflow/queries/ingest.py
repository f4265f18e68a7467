"""Queries for ingesting sensor board readings through the topics into the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, from_json, inline, length, lit

from tallyflow.operators import lines, messages, store_health
from tallyflow.operators.messages import accepted
from tallyflow.plans.store_upkeep import catch_up
from tallyflow.plans.systems import run_noise_pipeline, run_traffic_pipeline
from tallyflow.session import new_work_path
from tallyflow.sources import stores
from tallyflow.sources.tables import read_table, stream_table
from tallyflow.sources.topics import FolderTopic, get_sensor_topic, get_volume_topic
from tallyflow.streaming.producers import publish_sensors, publish_volumes
from tallyflow.streaming.runner import AVAILABLE_NOW, await_queries
from tallyflow.streaming.writers import split_rejects, store_readings, store_volumes

_MESSAGE = ("kafka_partition", "kafka_offset", "device_id")


def _read_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_messages", spread=True)


def _make_writer_paths(spark: SparkSession) -> tuple[str, str, str]:
    work_dir = new_work_path(spark, "writer")
    return f"{work_dir}/table", f"{work_dir}/quarantine", f"{work_dir}/checkpoint"


def calibrate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's distance in whole centimetres, flagging invalid samples."""
    samples_df = read_table(spark, data_dir, "board_samples")
    return lines.calibrate_distance(samples_df).drop("echo_us", "sound")


def samples_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each sample as the serial lines that its board sends."""
    return lines.samples_to_lines(read_table(spark, data_dir, "board_samples"))


def volume_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the noise producer over all captured serial lines and return the published text messages."""
    topic_path, quarantine_path, checkpoint_path = _make_writer_paths(spark)
    topic = FolderTopic(topic_path, "volumes")
    lines_stream = stream_table(spark, data_dir, "serial_lines")
    await_queries(
        *publish_volumes(
            lines_stream, topic, quarantine_path, checkpoint_path, AVAILABLE_NOW
        )
    )
    return topic.read(spark).select(
        col("kafka_offset").alias("line_id"),
        "device_id",
        col("logged_at").alias("captured_at"),
        "topic",
        col("payload").cast("string"),
    )


def sensor_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the traffic producer over all captured serial lines and return the published events."""
    topic_path, _, checkpoint_path = _make_writer_paths(spark)
    topic = FolderTopic(topic_path, "sensors")
    lines_stream = stream_table(spark, data_dir, "serial_lines", spread=True)
    await_queries(publish_sensors(lines_stream, topic, checkpoint_path, AVAILABLE_NOW))
    event = from_json(
        col("payload").cast("string"), "type string, value int, ts string"
    )
    published_df = topic.read(spark).select(
        "kafka_offset", "device_id", inline(array(event))
    )
    return published_df.withColumnsRenamed(
        {"kafka_offset": "line_id", "type": "sensor_type"}
    )


def volume_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the volume topic into the noise store and return the stored rows."""
    table_path, quarantine_path, checkpoint_path = _make_writer_paths(spark)
    topic = get_volume_topic(data_dir)
    await_queries(
        store_volumes(
            spark, topic, table_path, quarantine_path, checkpoint_path, AVAILABLE_NOW
        )
    )
    return stores.volume_store(table_path).read(spark)


def sensor_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the sensor topic into the traffic store and return the stored rows."""
    table_path, quarantine_path, checkpoint_path = _make_writer_paths(spark)
    topic = get_sensor_topic(data_dir)
    await_queries(
        store_readings(
            spark, topic, table_path, quarantine_path, checkpoint_path, AVAILABLE_NOW
        )
    )
    return stores.sensor_store(table_path).read(spark)


def sensor_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined sensor messages with their rejection reasons."""
    table_path, quarantine_path, checkpoint_path = _make_writer_paths(spark)
    topic = get_sensor_topic(data_dir)
    await_queries(
        split_rejects(
            spark, topic, table_path, quarantine_path, checkpoint_path, AVAILABLE_NOW
        )
    )
    payload_bytes = (
        coalesce(length("payload"), lit(0)).cast("long").alias("payload_bytes")
    )
    rejected_df = stores.create_quarantine_store(quarantine_path).read(spark)
    return rejected_df.select(*_MESSAGE, "logged_at", "reason", payload_bytes)


def volume_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per device, the volume payloads accepted by the store and by the live view."""
    return messages.audit_volumes(read_table(spark, data_dir, "volume_messages"))


def message_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's event time as parsed by the store and by the live view."""
    event_times_df = messages.parse_event_times(_read_sensor_messages(spark, data_dir))
    return event_times_df.select(*_MESSAGE, "ts_form", "stored_ts", "live_ts")


def normalize_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per valid sound or distance message."""
    readings_df = accepted(
        messages.validate_long_events(_read_sensor_messages(spark, data_dir))
    )
    return readings_df.select(*_MESSAGE, "sensor_type", "value", "ts_text")


def normalize_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize long- and wide-format messages into sound and distance channel updates."""
    updates_df = accepted(
        messages.validate_wide_events(_read_sensor_messages(spark, data_dir))
    )
    return updates_df.select(*_MESSAGE, "sound_level", "distance")


def sensor_store_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the traffic store from the topic's retained messages and return its rows."""
    table_path, quarantine_path, _ = _make_writer_paths(spark)
    store_copy = stores.sensor_store(table_path).create(spark)
    store_copy.append(read_table(spark, data_dir, "sensor_readings"), "copy")
    return catch_up(
        spark,
        get_sensor_topic(data_dir),
        table_path,
        quarantine_path,
        long_fractions=False,
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per Kafka partition, the retained messages that are stored, skipped or pending."""
    retained_df = read_table(spark, data_dir, "sensor_messages")
    return store_health.reconcile(
        retained_df, read_table(spark, data_dir, "sensor_readings")
    )


def noise_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream captured serial lines through a topic and a store, and summarize breaches per device."""
    work_dir = new_work_path(spark, "noise-system")
    lines_stream = stream_table(spark, data_dir, "serial_lines")
    topic = FolderTopic(f"{work_dir}/topic", "volumes")
    return run_noise_pipeline(lines_stream, topic, work_dir).drop("span_us")


def traffic_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw samples as serial lines through a topic and a store, and return hourly sensor statistics."""
    work_dir = new_work_path(spark, "traffic-system")
    samples_stream = stream_table(spark, data_dir, "board_samples", spread=True)
    return run_traffic_pipeline(
        samples_stream, FolderTopic(f"{work_dir}/topic", "sensors"), work_dir
    )
