"""Incremental per-device correlation of sound and distance over a stream of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.correlation import (
    block_from_moments,
    group_blocks,
    with_time_bucket,
    merge_blocks,
    conditional_moments,
    pearson_correlation,
)
from tallyflow.sensors import DISTANCE, MIN_CORRELATION_PAIRS, DEVICE_KEYS, SOUND
from tallyflow.session import cached
from tallyflow.sources.stores import BATCH_COLUMN, HourlyStore
from tallyflow.streaming.runner import LiveTable, TriggerInterval, for_each_batch

_BUCKET_KEYS = ["device_id", "bucket_start"]
_MOMENTS_TYPE = "struct<rows: long, known: long, mean: double, variance: double>"
_BUCKET_MOMENTS_SCHEMA = f"device_id string, bucket_start timestamp_ntz, sound {_MOMENTS_TYPE}, distance {_MOMENTS_TYPE}"


class LiveCorrelation(LiveTable):
    """Merges each micro-batch's new sound-distance pairs into one block of statistics per device.

    A matching reading may arrive arbitrarily late, so each batch persists its moments per device
    and time bucket. Later batches scan only the moments near their own devices and time ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        bucket: str = "1 second",
        min_pairs: int = MIN_CORRELATION_PAIRS,
    ) -> None:
        super().__init__(spark, base_dir, DEVICE_KEYS)
        self.bucket, self.min_pairs = bucket, min_pairs
        self._seen = HourlyStore(
            f"{base_dir}/seen", _BUCKET_MOMENTS_SCHEMA, "bucket_start"
        )

    def start(
        self, readings: DataFrame, period: TriggerInterval = "10 seconds"
    ) -> StreamingQuery:
        """Start the query on a stream of stored traffic readings."""
        filtered_df = readings.filter(col("sensor_type").isin(SOUND, DISTANCE))
        bucketed_df = with_time_bucket(filtered_df, self.bucket).select(
            *_BUCKET_KEYS, "sensor_type", "value"
        )
        return for_each_batch(bucketed_df, self._advance, self.checkpoint, period)

    def read(self) -> DataFrame:
        """Return ``(device_id, pairs, correlation)`` for each device with at least one pair."""
        return pearson_correlation(self.table.read(), DEVICE_KEYS, self.min_pairs)

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        is_sound = col("sensor_type") == SOUND
        moment_aggs = (
            conditional_moments(is_sound).alias("sound"),
            conditional_moments(~is_sound).alias("distance"),
        )
        with cached(batch_df.groupBy(*_BUCKET_KEYS).agg(*moment_aggs)) as moments_df:
            self._seen.append(moments_df, batch_id)
            blocks_df = self._new_blocks(moments_df, batch_id)
            previous_df = self.table.lookup(moments_df, before=batch_id)
            all_blocks_df = (
                blocks_df if previous_df is None else blocks_df.unionByName(previous_df)
            )
            self.table.upsert(merge_blocks(all_blocks_df, DEVICE_KEYS), batch_id)

    def _new_blocks(self, moments_df: DataFrame, batch_id: int) -> DataFrame:
        """Pair each bucket's new readings with each other and with those of all earlier batches."""
        sound = col("sound")
        distance = col("distance")
        start = col("bucket_start")
        blocks_df = moments_df.select(
            "device_id", inline(array(block_from_moments(sound, distance)))
        )
        if batch_id > 0:
            time_ranges_df = moments_df.select(
                "device_id", start.alias("first"), start.alias("last")
            )
            history_df = self._seen.scan_around(time_ranges_df).filter(
                col(BATCH_COLUMN) < batch_id
            )
            joined_df = moments_df.join(
                history_df.select(*_BUCKET_KEYS, struct(sound, distance).alias("old")),
                _BUCKET_KEYS,
            )
            old = col("old")
            cross_batch_blocks = (
                block_from_moments(sound, old["distance"]),
                block_from_moments(old["sound"], distance),
            )
            blocks_df = blocks_df.union(
                joined_df.select("device_id", inline(array(*cross_batch_blocks)))
            )
        return group_blocks(blocks_df.filter(col("pairs") > 0), DEVICE_KEYS)
