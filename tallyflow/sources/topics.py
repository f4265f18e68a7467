"""Message topics backed by Kafka, or by a directory of Parquet files that emulates a broker.

With either backend, consumers receive ``topic, kafka_partition, kafka_offset, device_id, logged_at,
payload`` and producers supply ``line_id, device_id, captured_at, payload``. Messages are keyed by
device, so each device's messages stay in one partition and in order.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    from_json,
    lit,
    pmod,
    timestamp_add,
    try_element_at,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyflow.session import BATCH_ROWS_PER_TASK, get_parallelism
from tallyflow.sources.files import HadoopPath
from tallyflow.sources.tables import (
    MESSAGE_SCHEMA,
    repartition_small_file,
    stream_parquet,
    table_path,
)

StartingOffsets = Literal["earliest", "latest"]
_KAFKA_MAX_OFFSETS_OPTION = "maxOffsetsPerTrigger"


class Topic(Protocol):
    """The topic interface used by producers and consumers."""

    # Number of partitions, or None if unknown.
    partitions: int | None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartingOffsets,
        ordered: bool = False,
    ) -> DataFrame:
        """Read the messages as a stream. ``start`` applies only to a new ``checkpoint``.

        By default, micro-batches are limited in size and their boundaries ignore message time.
        With ``ordered``, each micro-batch contains all available messages, for consumers that
        split it by time themselves.
        """

    def publisher(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes ``messages_df`` to the topic."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Publishing is exactly-once.

    There is no broker to assign offsets and timestamps, so published messages use ``line_id`` as
    their offset and ``captured_at`` as their arrival time.
    """

    path: str
    name: str
    partitions: int = 6
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return repartition_small_file(
            spark.read.schema(MESSAGE_SCHEMA).parquet(self.path), self.path
        )

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartingOffsets,
        ordered: bool = False,
    ) -> DataFrame:
        _validate_starting_offsets(start)
        files_per_batch = None if ordered else self.files_per_batch
        messages_df = stream_parquet(
            spark, self.path, MESSAGE_SCHEMA, files_per_batch, bounded=not ordered
        )
        end_offsets_json = self._backlog_ends(spark, checkpoint, start)
        if json.loads(end_offsets_json):
            messages_df = messages_df.filter(_is_new_message(end_offsets_json))
        return repartition_small_file(messages_df, self.path)

    def publisher(self, messages_df: DataFrame) -> DataStreamWriter:
        records_df = messages_df.select(
            lit(self.name).alias("topic"),
            pmod(xxhash64("device_id"), lit(self.partitions)).alias("kafka_partition"),
            col("line_id").alias("kafka_offset"),
            "device_id",
            col("captured_at").alias("logged_at"),
            "payload",
        )
        return records_df.writeStream.format("parquet").option("path", self.path)

    def _backlog_ends(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets
    ) -> str:
        """Return the last offset and timestamp to skip in each partition, as JSON.

        The result is saved in the checkpoint on first subscription and reused afterwards.
        """
        offsets_file = HadoopPath(spark, f"{checkpoint}/start-offsets.json")
        if not offsets_file.exists():
            offset_rows = []
            if start == "latest":
                by_partition = self.read(spark).groupBy("kafka_partition")
                offset_rows = by_partition.agg(
                    F.max("kafka_offset"), F.max("logged_at")
                ).collect()
            end_offsets = {
                partition: {"offset": offset, "time": ts.isoformat()}
                for partition, offset, ts in offset_rows
            }
            offsets_file.create_text(json.dumps(end_offsets))
        return offsets_file.read_text()


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; publishing is at-least-once.

    Attributes:
        options: connector options, such as ``kafka.bootstrap.servers``.
        zone: the local time zone that arrival times are converted to.
        partitions: the partition count, which lets a consumer detect when all partitions have
            advanced past a given time.
    """

    name: str
    options: Mapping[str, str]
    zone: str = "UTC"
    partitions: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.options, subscribe=self.name)
        return from_kafka_records(reader.load(), self.zone)

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartingOffsets,
        ordered: bool = False,
    ) -> DataFrame:
        _validate_starting_offsets(start)
        options = {**self.options, "subscribe": self.name, "startingOffsets": start}
        if ordered:
            options.pop(_KAFKA_MAX_OFFSETS_OPTION, None)
        elif _KAFKA_MAX_OFFSETS_OPTION not in options:
            options[_KAFKA_MAX_OFFSETS_OPTION] = str(
                BATCH_ROWS_PER_TASK.of(spark) * get_parallelism(spark)
            )
        return from_kafka_records(
            spark.readStream.load(format="kafka", **options), self.zone
        )

    def publisher(self, messages_df: DataFrame) -> DataStreamWriter:
        writer = to_kafka_records(messages_df).writeStream.format("kafka")
        return writer.options(**self.options, topic=self.name)


def get_volume_topic(data_dir: str) -> FolderTopic:
    """Return the topic of noise messages in ``data_dir``."""
    return FolderTopic(table_path(data_dir, "volume_messages"), "volumes")


def get_sensor_topic(data_dir: str) -> FolderTopic:
    """Return the topic of traffic messages in ``data_dir``."""
    return FolderTopic(table_path(data_dir, "sensor_messages"), "sensors")


def from_kafka_records(records_df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    epoch_micros = unix_micros("timestamp")
    utc_timestamp = timestamp_add(
        "MICROSECOND", epoch_micros, lit("1970-01-01").cast("timestamp_ntz")
    )
    return records_df.select(
        "topic",
        col("partition").cast("long").alias("kafka_partition"),
        col("offset").alias("kafka_offset"),
        # Boards that send no key are treated as a single device, named after the topic.
        coalesce(col("key").cast("string"), "topic").alias("device_id"),
        convert_timezone(lit("UTC"), lit(zone), utc_timestamp).alias("logged_at"),
        col("value").alias("payload"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert outgoing messages to the schema expected by Spark's Kafka sink."""
    return messages_df.select(
        col("device_id").alias("key"), col("payload").alias("value")
    )


def _is_new_message(end_offsets_json: str) -> Column:
    """Return a predicate that matches messages past the end of their partition's backlog.

    Offsets in a folder topic need not increase with time, so either a higher offset or a later
    timestamp marks a message as new.
    """
    end_offsets = from_json(
        lit(end_offsets_json), "map<string, struct<offset long, time timestamp_ntz>>"
    )
    backlog_end = try_element_at(end_offsets, col("kafka_partition").cast("string"))
    is_after_backlog = (col("kafka_offset") > backlog_end["offset"]) | (
        col("logged_at") > backlog_end["time"]
    )
    return backlog_end.isNull() | is_after_backlog


def _validate_starting_offsets(start: str) -> None:
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
