"""Streaming jobs that ingest a topic into a store, starting from the earliest offset.

Each message is parsed once and written exactly once, to either the store or the quarantine. The
store is a Parquet directory or a database table keyed by partition and offset.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.messages import validate_stored_events, validate_stored_volumes
from tallyflow.sources.database import (
    SENSOR_STORE_COLUMNS,
    VOLUME_STORE_COLUMNS,
    DatabaseTable,
)
from tallyflow.sources.stores import (
    ParquetStore,
    create_quarantine_store,
    sensor_store,
    volume_store,
)
from tallyflow.sources.tables import MESSAGE_SCHEMA
from tallyflow.sources.topics import Topic
from tallyflow.streaming.runner import (
    EVERY_SECOND,
    TriggerInterval,
    get_batch_label,
    consume_messages,
)


def store_volumes(
    spark: SparkSession,
    topic: Topic,
    table: str | DatabaseTable,
    quarantine: str,
    checkpoint: str,
    period: TriggerInterval = EVERY_SECOND,
) -> StreamingQuery:
    """Append every numeric payload to the noise store, timestamped with its arrival time."""
    validated_df = validate_stored_volumes(
        topic.subscribe(spark, checkpoint, "earliest")
    )
    readings_df = validated_df.withColumn("read_at", col("logged_at"))
    if isinstance(table, DatabaseTable):
        return _stream_to_database(
            readings_df, table, VOLUME_STORE_COLUMNS, quarantine, checkpoint, period
        )
    return _stream_to_store(
        readings_df, volume_store(table), quarantine, checkpoint, period
    )


def store_readings(
    spark: SparkSession,
    topic: Topic,
    table: str | DatabaseTable,
    quarantine: str,
    checkpoint: str,
    period: TriggerInterval = EVERY_SECOND,
) -> StreamingQuery:
    """Append every event with a type and a value to the traffic store, including late events."""
    readings_df = validate_stored_events(topic.subscribe(spark, checkpoint, "earliest"))
    if isinstance(table, DatabaseTable):
        return _stream_to_database(
            readings_df, table, SENSOR_STORE_COLUMNS, quarantine, checkpoint, period
        )
    return _stream_to_store(
        readings_df, sensor_store(table), quarantine, checkpoint, period
    )


def split_rejects(
    spark: SparkSession,
    topic: Topic,
    table: str,
    quarantine: str,
    checkpoint: str,
    period: TriggerInterval = EVERY_SECOND,
) -> StreamingQuery:
    """Write valid traffic messages to ``table`` unchanged and quarantine the rest."""
    validated_df = validate_stored_events(
        topic.subscribe(spark, checkpoint, "earliest")
    )
    return _stream_to_store(
        validated_df,
        ParquetStore(table, MESSAGE_SCHEMA),
        quarantine,
        checkpoint,
        period,
    )


def _stream_to_store(
    validated_df: DataFrame,
    store: ParquetStore,
    quarantine: str,
    checkpoint: str,
    period: TriggerInterval,
) -> StreamingQuery:
    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append(batch_df, get_batch_label(batch_df, batch_id))

    columns = store.create(validated_df.sparkSession).columns
    return consume_messages(
        validated_df,
        append_batch,
        columns,
        create_quarantine_store(quarantine),
        checkpoint,
        period,
    )


def _stream_to_database(
    validated_df: DataFrame,
    table: DatabaseTable,
    column_types: Mapping[str, str],
    quarantine: str,
    checkpoint: str,
    period: TriggerInterval,
) -> StreamingQuery:
    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df)

    table.create(validated_df.sparkSession, column_types)
    columns = table.read(validated_df.sparkSession).columns
    return consume_messages(
        validated_df,
        append_batch,
        columns,
        create_quarantine_store(quarantine),
        checkpoint,
        period,
    )
