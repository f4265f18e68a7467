"""Streaming producers that publish captured serial lines to topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.lines import sensor_payloads, volume_payloads
from tallyflow.operators.messages import accepted, rejected
from tallyflow.sources.topics import Topic
from tallyflow.streaming.runner import EVERY_SECOND, TriggerInterval, start_stream


def publish_volumes(
    lines_df: DataFrame,
    topic: Topic,
    quarantine: str,
    checkpoint: str,
    period: TriggerInterval = EVERY_SECOND,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Publish each non-blank noise line as text. A second query quarantines invalid UTF-8 lines."""
    validated_df = volume_payloads(lines_df)
    quarantine_writer = (
        rejected(validated_df).drop("payload").writeStream.option("path", quarantine)
    )
    return (
        start_stream(
            topic.publisher(accepted(validated_df)), f"{checkpoint}/topic", period
        ),
        start_stream(
            quarantine_writer.format("parquet"), f"{checkpoint}/quarantine", period
        ),
    )


def publish_sensors(
    lines_df: DataFrame,
    topic: Topic,
    checkpoint: str,
    period: TriggerInterval = EVERY_SECOND,
) -> StreamingQuery:
    """Publish each well-formed ``KIND,value`` traffic line as JSON, with its capture time."""
    return start_stream(topic.publisher(sensor_payloads(lines_df)), checkpoint, period)
