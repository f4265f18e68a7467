"""Data quality checks and repairs for the traffic store: counts, duplicates, missing messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from tallyflow.functions.numbers import sum_or_zero
from tallyflow.functions.times import to_micros
from tallyflow.operators.skew import lookup_join

TOPIC_PARTITION_KEY = ("topic", "kafka_partition")
MESSAGE_KEY = (*TOPIC_PARTITION_KEY, "kafka_offset")


def count_daily_readings(
    readings_df: DataFrame, late_threshold: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Count total, null, late and future-dated rows per device, sensor type and received date."""
    delay = col("delay_us")
    return (
        readings_df.withColumn(
            "delay_us", to_micros(col("received_at") - col("event_ts"))
        )
        .withColumn("received_date", col("received_at").cast("date"))
        .groupBy("device_id", "sensor_type", "received_date")
        .agg(
            count("*").alias("readings"),
            count_if(isnull("value")).alias("null_values"),
            count_if(delay > late_threshold // timedelta(microseconds=1)).alias(
                "late_rows"
            ),
            count_if(delay < 0).alias("future_rows"),
            F.max(delay).alias("max_delay_us"),
        )
    )


def deduplicate_messages(readings_df: DataFrame) -> DataFrame:
    """Keep the earliest received row per message, with its stored row count as ``copies``."""
    other_cols = [
        name
        for name in readings_df.columns
        if name not in (*MESSAGE_KEY, "received_at")
    ]
    return (
        readings_df.groupBy(*MESSAGE_KEY)
        .agg(
            F.min(struct("received_at", *other_cols)).alias("row"),
            count("*").alias("copies"),
        )
        .select(*MESSAGE_KEY, "row.*", "copies")
        .select(*readings_df.columns, "copies")
    )


def find_missing_messages(messages_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the messages whose topic, partition and offset are not in ``stored_df``.

    The store has much longer retention than the topic, so stored rows below each partition's
    earliest retained offset are filtered out before the shuffle.
    """
    min_offsets = messages_df.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.min("kafka_offset").alias("oldest")
    )
    joined_df = lookup_join(
        stored_df.select(*MESSAGE_KEY), min_offsets, TOPIC_PARTITION_KEY
    )
    stored_keys = (
        joined_df.filter(col("kafka_offset") >= col("oldest"))
        .select(*MESSAGE_KEY)
        .distinct()
    )
    return messages_df.join(stored_keys, list(MESSAGE_KEY), "left_anti")


def reconcile(messages_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Report stored row counts and the ingestion status of retained messages per topic partition.

    A message is ``matched`` if it is stored, ``skipped`` if it is missing but a later offset is
    stored, and ``waiting`` otherwise.
    """
    copies = col("copies")
    retained = col("retained")
    offset_counts = (
        stored_df.select(*MESSAGE_KEY, lit(True).alias("is_stored"))
        .union(messages_df.select(*MESSAGE_KEY, lit(False)))
        .groupBy(*MESSAGE_KEY)
        .agg(
            count_if("is_stored").alias("copies"),
            count_if(~col("is_stored")).alias("retained"),
        )
    )
    max_offsets = stored_df.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.max("kafka_offset").alias("last_stored_offset")
    )
    matched = sum_or_zero(when(copies > 0, retained))
    is_skipped = (copies == 0) & (col("kafka_offset") < col("last_stored_offset"))
    skipped = sum_or_zero(when(is_skipped, retained))
    return (
        lookup_join(offset_counts, max_offsets, TOPIC_PARTITION_KEY, "left")
        .groupBy(*TOPIC_PARTITION_KEY)
        .agg(
            F.sum(copies).alias("stored_rows"),
            (F.sum(copies) - count_if(copies > 0)).alias("repeated_rows"),
            F.max("last_stored_offset").alias("last_stored_offset"),
            F.sum(retained).alias("retained"),
            matched.alias("matched"),
            skipped.alias("skipped"),
            (F.sum(retained) - matched - skipped).alias("waiting"),
        )
    )
