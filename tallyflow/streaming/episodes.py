"""Streaming detection of noise breach episodes, emitted as soon as they end."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, isnotnull, lit, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.times import timestamp_ntz_lit
from tallyflow.operators.breaches import is_above, is_breach_start
from tallyflow.operators.messages import ARRIVAL_COLUMNS, validate_live_volumes
from tallyflow.operators.ranking import latest_k
from tallyflow.operators.series import SlicedSeries
from tallyflow.sensors import BREACH_THRESHOLD, DEVICE_KEYS
from tallyflow.session import BATCH_ROWS_PER_TASK, cached, get_parallelism
from tallyflow.sources.results import ResultTable
from tallyflow.sources.stores import BATCH_COLUMN, ParquetStore, create_quarantine_store
from tallyflow.sources.topics import StartingOffsets, Topic
from tallyflow.streaming.runner import (
    EVERY_SECOND,
    LiveTable,
    TriggerInterval,
    consume_messages,
)

EPISODE_SCHEMA = (
    "device_id string, episode_no long, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "readings long, peak_volume int, is_open boolean"
)


# A position in arrival order: a timestamp and the last partition included at it (None for all).
_Cutoff = tuple[datetime | None, int | None]


class BreachLog(LiveTable):
    """Appends closed breaches to the ``ended`` store, keeping each device's latest breach as state.

    A device's messages may span several Kafka partitions, so they are buffered in a table until
    every partition has advanced past them or they are ``allowed_lateness`` older than the newest
    message. Ready messages are processed in bounded chunks, split by arrival time. A message that
    arrives after its cutoff is still counted, but is ordered after those already processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        threshold: float = BREACH_THRESHOLD,
        allowed_lateness: timedelta = timedelta(minutes=1),
    ) -> None:
        super().__init__(spark, base_dir, DEVICE_KEYS)
        self.threshold = threshold
        self.patience = allowed_lateness
        self.ended = ParquetStore(f"{base_dir}/ended", EPISODE_SCHEMA)
        self.quarantine = create_quarantine_store(f"{base_dir}/quarantine")
        self._held = ResultTable(spark, f"{base_dir}/held")

    def start(
        self,
        topic: Topic,
        period: TriggerInterval = EVERY_SECOND,
        start: StartingOffsets = "earliest",
    ) -> StreamingQuery:
        """Consume the volume topic. Rejected messages are quarantined and never close a breach."""
        self.ended.create(self.spark)
        messages_df = topic.subscribe(self.spark, self.checkpoint, start, ordered=True)
        validated_df = validate_live_volumes(messages_df)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._hold(batch_df, batch_id)
            for cutoff in self._cuts(self._waiting(batch_id), topic.partitions):
                self._settle(batch_id, cutoff)

        columns = ["device_id", *ARRIVAL_COLUMNS, "volume"]
        return consume_messages(
            validated_df,
            process_batch,
            columns,
            self.quarantine,
            self.checkpoint,
            period,
            cache=False,
        )

    def read(self) -> DataFrame:
        """Return all closed and open breaches so far, assuming no late messages will arrive."""
        version = self.table.version()
        state_df = self.table.read(version)
        pending_df = self._waiting(self.table.notes(version)["batch"], version)
        ended_df = self.ended.scan(self.spark).filter(
            col(BATCH_COLUMN).cast("long") <= lit(version)
        )
        return ended_df.drop(BATCH_COLUMN).unionByName(
            self._episodes(pending_df, state_df)
        )

    def _hold(self, messages_df: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and self._held.version() != batch_id:
            messages_df = messages_df.union(self._waiting(batch_id - 1))
        self._held.replace(messages_df.sortWithinPartitions("logged_at"), batch_id)

    def _waiting(self, batch_id: int, version: int | None = None) -> DataFrame:
        """Return the messages buffered as of ``batch_id`` and unprocessed at state ``version``."""
        buffered_df = self._held.read(batch_id)
        progress = self.table.notes(version)
        if progress.get("batch") != batch_id or progress["time"] is None:
            return buffered_df
        return buffered_df.filter(
            ~_is_within_cutoff(
                (datetime.fromisoformat(progress["time"]), progress["partition"])
            )
        )

    def _cuts(self, pending_df: DataFrame, num_partitions: int | None) -> list[_Cutoff]:
        """Return the cutoff of each chunk. Messages after the final cutoff stay buffered."""
        partition_stats = (
            pending_df.groupBy("kafka_partition")
            .agg(F.max("logged_at"), F.count("*"))
            .collect()
        )
        if not partition_stats:
            return [(None, None)]
        high_watermarks = [(time, partition) for partition, time, _ in partition_stats]
        final_cutoff = (max(high_watermarks)[0] - self.patience, None)
        if (
            num_partitions
            and len(partition_stats) >= num_partitions
            and min(high_watermarks)[0] > final_cutoff[0]
        ):
            final_cutoff = min(high_watermarks)
        rows_per_chunk = BATCH_ROWS_PER_TASK.of(self.spark) * get_parallelism(
            self.spark
        )
        num_chunks = math.ceil(
            sum(count for *_, count in partition_stats) / rows_per_chunk
        )
        quantiles = [i / num_chunks for i in range(1, num_chunks)]
        split_times = (
            pending_df.agg(percentile_approx("logged_at", quantiles)).first()[0]
            if quantiles
            else []
        )
        return [
            *(
                (time, None)
                for time in sorted(set(split_times))
                if time < final_cutoff[0]
            ),
            final_cutoff,
        ]

    def _settle(self, batch_id: int, cutoff: _Cutoff) -> None:
        current_version = self.table.version()
        ready_df = self._waiting(batch_id).filter(_is_within_cutoff(cutoff))
        version = 0 if current_version is None else current_version + 1
        progress = {
            "batch": batch_id,
            "time": cutoff[0] and cutoff[0].isoformat(),
            "partition": cutoff[1],
        }
        with cached(
            self._episodes(ready_df, self.table.lookup(ready_df, before=version))
        ) as episodes_df:
            self.ended.append(episodes_df.filter(~col("is_open")), version)
            latest_df = latest_k(episodes_df, DEVICE_KEYS, ["episode_no"], 1).drop(
                "place"
            )
            self.table.upsert(latest_df, version, progress)

    def _episodes(
        self, messages_df: DataFrame, state_df: DataFrame | None
    ) -> DataFrame:
        """Return the breaches that ``messages_df`` opens, extends or closes, given ``state_df``."""
        events_df = messages_df.select(
            "device_id",
            *ARRIVAL_COLUMNS,
            "volume",
            col("logged_at").alias("started_at"),
            col("logged_at").alias("ended_at"),
            lit(1).alias("readings"),
            lit(0).alias("ended_before"),
        )
        if state_df is not None:
            # One seed row carries each device's prior state. Its null arrival time sorts first.
            seed_df = state_df.withColumns(
                {
                    "volume": when(col("is_open"), col("peak_volume")),
                    "ended_before": col("episode_no") - col("is_open").cast("int"),
                }
            )
            events_df = events_df.unionByName(seed_df, allowMissingColumns=True).select(
                *events_df.columns
            )

        episode_increment = is_breach_start(self.threshold).cast("int") + col(
            "ended_before"
        )
        numbered_series = SlicedSeries.of(
            events_df, DEVICE_KEYS, ARRIVAL_COLUMNS
        ).add_steps(["volume", "ended_before"], episode_no=episode_increment)
        above_threshold = is_above(self.threshold)
        by_episode = numbered_series.to_df().groupBy("device_id", "episode_no")
        return by_episode.agg(
            F.min(when(above_threshold, col("started_at"))).alias("started_at"),
            F.max(when(above_threshold, col("ended_at"))).alias("ended_at"),
            F.sum(when(above_threshold, col("readings"))).alias("readings"),
            F.max("volume").alias("peak_volume"),
            bool_and(above_threshold).alias("is_open"),
        ).filter(isnotnull("readings"))


def _is_within_cutoff(cutoff: _Cutoff) -> Column:
    time, partition = cutoff
    partition_included = (
        lit(True) if partition is None else col("kafka_partition") <= partition
    )
    return (col("logged_at") < timestamp_ntz_lit(time)) | (
        (col("logged_at") == timestamp_ntz_lit(time)) & partition_included
    )
