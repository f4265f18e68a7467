"""Fan-out of one traffic topic to independent consumers for the store and the live view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.numbers import sum_or_zero
from tallyflow.sources.stores import create_quarantine_store, sensor_store
from tallyflow.sources.topics import Topic
from tallyflow.streaming.aggregates import CurrentValues
from tallyflow.streaming.runner import EVERY_SECOND, TriggerInterval
from tallyflow.streaming.writers import store_readings


class TrafficFanOut:
    """Runs the ``store`` and ``live`` consumers as separate queries with their own checkpoints.

    Either can be stopped without blocking the other, and catches up when restarted.
    """

    def __init__(self, spark: SparkSession, topic: Topic, base_dir: str) -> None:
        self.spark, self.topic = spark, topic
        self.store = sensor_store(f"{base_dir}/store/readings")
        self.quarantine = create_quarantine_store(f"{base_dir}/store/quarantine")
        self.live = CurrentValues(spark, f"{base_dir}/live")
        self._store_checkpoint = f"{base_dir}/store/checkpoint"

    def start(
        self,
        period: TriggerInterval = EVERY_SECOND,
        consumers: Sequence[str] = ("store", "live"),
    ) -> dict[str, StreamingQuery]:
        """Start or resume ``consumers`` and return their streaming queries by name."""
        paths = (self.store.path, self.quarantine.path, self._store_checkpoint)
        start_fns = {
            "store": lambda: store_readings(self.spark, self.topic, *paths, period),
            "live": lambda: self.live.start(self.topic, period),
        }
        return {name: start_fns[name]() for name in consumers}

    def progress(self) -> DataFrame:
        """Return each consumer's accepted and rejected counts per partition, from its own output."""
        stored_df = self.store.read(self.spark)
        quarantined_df = self.quarantine.read(self.spark)
        store_counts_df = stored_df.unionByName(
            quarantined_df, allowMissingColumns=True
        ).select(
            "kafka_partition",
            "sensor_type",
            lit(1).alias("messages"),
            col("value").alias("value_sum"),
            col("kafka_offset").alias("last_offset"),
        )
        return _aggregate_progress("store", store_counts_df).union(
            _aggregate_progress("live", self.live.table.read())
        )


def _aggregate_progress(consumer: str, counts_df: DataFrame) -> DataFrame:
    """Aggregate message counts per partition. A null sensor type marks rejected messages."""
    is_accepted = isnotnull("sensor_type")
    return counts_df.groupBy(lit(consumer).alias("consumer"), "kafka_partition").agg(
        sum_or_zero(when(is_accepted, col("messages"))).alias("accepted"),
        sum_or_zero(when(~is_accepted, col("messages"))).alias("rejected"),
        sum_or_zero(when(is_accepted, col("value_sum"))).alias("value_sum"),
        F.max("last_offset").alias("last_offset"),
    )
