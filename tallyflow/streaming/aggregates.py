"""Running aggregates (counts, levels and means) with no state expiry, upserted as they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.messages import ARRIVAL_COLUMNS, accepted, validate_long_events
from tallyflow.operators.ratings import (
    USER_MOVIE_KEY,
    aggregate_ratings,
    compute_tag_weights,
)
from tallyflow.operators.text import compute_word_frequencies
from tallyflow.operators.traffic import aggregate_minute_levels
from tallyflow.session import cached, materialize
from tallyflow.sources.topics import StartingOffsets, Topic
from tallyflow.streaming.runner import (
    EVERY_SECOND,
    LiveTable,
    TriggerInterval,
    for_each_batch,
)


class WordCounts(LiveTable):
    """``(word, occurrences, texts)`` over all texts so far."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir, ["word"])

    def start(
        self, texts: DataFrame, period: TriggerInterval = EVERY_SECOND
    ) -> StreamingQuery:
        """Start the query on a stream with a ``text`` column."""
        return self._follow(compute_word_frequencies(texts), period)


class MinuteLevels(LiveTable):
    """Levels per device, sensor and event-time minute. Late readings update their window."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir, ["device_id", "sensor_type", "minute_start"])

    def start(
        self, readings: DataFrame, period: TriggerInterval = EVERY_SECOND
    ) -> StreamingQuery:
        """Start the query on a stream of readings.

        No watermark is set, since one board with a fast clock would close every device's windows.
        """
        return self._follow(aggregate_minute_levels(readings), period)


class MessageCounts(LiveTable):
    """Counts of valid traffic messages per device and sensor since the first subscription."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir, ["device_id", "sensor_type"])

    def start(
        self,
        topic: Topic,
        period: TriggerInterval = EVERY_SECOND,
        start: StartingOffsets = "earliest",
    ) -> StreamingQuery:
        """Consume the sensor topic. Restarts ignore ``start`` and resume from the checkpoint."""
        readings_df = accepted(
            validate_long_events(topic.subscribe(self.spark, self.checkpoint, start))
        )
        counts_df = readings_df.groupBy(*self.table.keys).agg(
            count("*").alias("message_count"),
            F.min("logged_at").alias("first_logged_at"),
        )
        return self._follow(counts_df, period)


class CurrentValues(LiveTable):
    """The latest value for each device and sensor, by arrival order.

    State is kept per topic partition, with rejected messages under a null ``sensor_type``, so it
    also tracks the consumer's progress.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(
            spark, base_dir, ["kafka_partition", "device_id", "sensor_type"]
        )

    def start(
        self,
        topic: Topic,
        period: TriggerInterval = EVERY_SECOND,
        start: StartingOffsets = "earliest",
    ) -> StreamingQuery:
        """Consume the sensor topic."""
        validated_df = validate_long_events(
            topic.subscribe(self.spark, self.checkpoint, start)
        )
        sensor_type = when(isnull("reason"), col("sensor_type"))
        grouped = validated_df.withColumn("sensor_type", sensor_type).groupBy(
            *self.table.keys
        )
        totals_df = grouped.agg(
            count("*").alias("messages"),
            F.sum("value").alias("value_sum"),
            F.max("kafka_offset").alias("last_offset"),
            F.max(struct(*ARRIVAL_COLUMNS, "value")).alias("newest"),
        )
        return self._follow(totals_df, period)

    def read(self) -> DataFrame:
        """Return the latest values as ``(device_id, sensor_type, value, logged_at)``."""
        valid_df = self.table.read().filter(isnotnull("sensor_type"))
        latest_df = valid_df.groupBy("device_id", "sensor_type").agg(
            F.max("newest").alias("newest")
        )
        return latest_df.select(
            "device_id", "sensor_type", "newest.value", "newest.logged_at"
        )


class MovieMeans(LiveTable):
    """The running tag-weighted mean rating of each movie in the catalogue.

    Each micro-batch is pre-aggregated to one row per movie before it is joined to the catalogue
    or merged into the table, so popular movies cause no skew.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir, ["movie_id"])

    def start(
        self,
        ratings: DataFrame,
        movies: DataFrame,
        tags: DataFrame,
        period: TriggerInterval = EVERY_SECOND,
    ) -> StreamingQuery:
        """Start the query on the ``ratings`` stream. Tag weights are computed once, at startup."""
        weights_df = materialize(compute_tag_weights(tags))

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            rated_df = batch_df.select(*USER_MOVIE_KEY, "rating").filter(
                isnotnull("rating")
            )
            batch_sums_df = aggregate_ratings(rated_df, weights_df, ["movie_id"]).join(
                movies, "movie_id"
            )
            with cached(
                batch_sums_df.select("movie_id", "title", "weight", "weighted_sum")
            ) as sums_df:
                previous_df = self.table.lookup(sums_df, before=batch_id)
                if previous_df is not None:
                    sums_df = sums_df.union(previous_df.select(*sums_df.columns))
                means_df = sums_df.groupBy("movie_id").agg(
                    F.max("title").alias("title"),
                    F.sum("weight").alias("weight"),
                    F.sum("weighted_sum").alias("weighted_sum"),
                    (F.sum("weighted_sum") / F.sum("weight")).alias("avg_rating"),
                )
                self.table.upsert(means_df, batch_id)

        return for_each_batch(ratings, upsert_batch, self.checkpoint, period)
