"""Live views over each device's latest readings.

Buffers are bounded by row count rather than time, and are ordered by arrival. They are stored in a
result table, so dashboards can read them and they survive restarts. Each micro-batch is merged
with a top-k that trims every task's rows before the shuffle, so a high-volume device does not skew
a single task as it would with a per-key state function. The result is independent of batch
boundaries and batch order. A micro-batch reads and writes only the buffers of the devices it
contains.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    isnotnull,
    lit,
    max_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.breaches import breach_summary
from tallyflow.operators.history import forward_fill_channels
from tallyflow.operators.messages import (
    ARRIVAL_COLUMNS,
    validate_live_volumes,
    validate_long_events,
    validate_wide_events,
)
from tallyflow.operators.ranking import latest_k
from tallyflow.operators.series import SlicedSeries
from tallyflow.sensors import (
    BREACH_THRESHOLD,
    CHANNELS,
    DISTANCE,
    NOISE_BUFFER_SIZE,
    DEVICE_KEYS,
    SOUND,
    TRAFFIC_BUFFER_SIZE,
)
from tallyflow.session import cached, run_concurrently
from tallyflow.sources.results import ResultTable
from tallyflow.sources.stores import create_quarantine_store
from tallyflow.sources.topics import StartingOffsets, Topic
from tallyflow.streaming.runner import (
    EVERY_SECOND,
    LiveTable,
    TriggerInterval,
    consume_messages,
)


class BufferedView(LiveTable, ABC):
    """Buffers the latest ``buffer_size`` messages per key and updates each changed device's view.

    Args:
        columns: the message columns to keep besides ``device_id`` and the arrival columns.
        lanes: the subset of ``columns`` that forms the buffer key together with ``device_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        buffer_size: int,
        columns: Sequence[str],
        lanes: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, base_dir, DEVICE_KEYS)
        self.quarantine = create_quarantine_store(f"{base_dir}/quarantine")
        self._buffers = ResultTable(spark, f"{base_dir}/buffers", DEVICE_KEYS)
        self._depth = buffer_size
        self._columns = ["device_id", *ARRIVAL_COLUMNS, *columns]
        self._buffer_keys = ["device_id", *lanes]

    @abstractmethod
    def _check(self, messages_df: DataFrame) -> DataFrame:
        """Validate messages, adding the typed columns and a rejection ``reason``."""

    @abstractmethod
    def _view(self, buffers_df: DataFrame) -> DataFrame:
        """Compute the view for the given devices from their buffered rows and ``message_count``."""

    def start(
        self,
        topic: Topic,
        period: TriggerInterval = EVERY_SECOND,
        start: StartingOffsets = "earliest",
        buffers_only: bool = False,
    ) -> StreamingQuery:
        """Consume ``topic``. Rejected messages go to ``quarantine`` instead of a buffer.

        Set ``buffers_only`` to skip the view if the output is only read through :meth:`buffers`.
        """
        validated_df = self._check(topic.subscribe(self.spark, self.checkpoint, start))
        process_batch = self._advance_buffers if buffers_only else self._advance
        return consume_messages(
            validated_df,
            process_batch,
            self._columns,
            self.quarantine,
            self.checkpoint,
            period,
        )

    def buffers(self) -> DataFrame:
        """Return the buffered messages, where ``place`` 1 is the oldest in each buffer."""
        position = row_number().over(
            Window.partitionBy(*self._buffer_keys).orderBy(*ARRIVAL_COLUMNS)
        )
        return self._buffers.read().select(position.alias("place"), *self._columns)

    def _advance_buffers(self, batch_df: DataFrame, batch_id: int) -> None:
        self._buffers.upsert(self._merge(batch_df, batch_id), batch_id)

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._merge(batch_df, batch_id)) as buffers_df:
            run_concurrently(
                batch_df.sparkSession,
                lambda: self._buffers.upsert(buffers_df, batch_id),
                lambda: self.table.upsert(self._view(buffers_df), batch_id),
            )

    def _merge(self, df: DataFrame, batch_id: int) -> DataFrame:
        partial_counts_df = df.select(
            "device_id", lit(0).alias("before"), lit(1).alias("added")
        )
        previous_df = self._buffers.lookup(df, before=batch_id)
        if previous_df is not None:
            df = df.union(previous_df.select(*df.columns))
            partial_counts_df = partial_counts_df.union(
                previous_df.select("device_id", "message_count", lit(0))
            )
        message_count = (F.max("before") + F.sum("added")).alias("message_count")
        counts_df = partial_counts_df.groupBy("device_id").agg(message_count)
        latest_df = latest_k(df, self._buffer_keys, ARRIVAL_COLUMNS, self._depth).drop(
            "place"
        )
        return latest_df.join(counts_df, "device_id")


class NoiseMonitor(BufferedView):
    """Buffers each device's latest volume readings and summarizes their threshold breaches.

    The metrics cover only the buffer, so they can decrease, and a breach can be truncated at the
    buffer boundary.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        threshold: float = BREACH_THRESHOLD,
        size: int = NOISE_BUFFER_SIZE,
    ) -> None:
        super().__init__(spark, base_dir, size, ["volume"])
        self.threshold = threshold

    def _check(self, messages_df: DataFrame) -> DataFrame:
        return validate_live_volumes(messages_df)

    def _view(self, buffers_df: DataFrame) -> DataFrame:
        return breach_summary(
            buffers_df, self.threshold, order=ARRIVAL_COLUMNS, short=True
        ).drop("span_us")


class TrafficMonitor(BufferedView):
    """Tracks each sensor's current value and buffer mean, and each device's message count."""

    def __init__(
        self, spark: SparkSession, base_dir: str, size: int = TRAFFIC_BUFFER_SIZE
    ) -> None:
        super().__init__(
            spark, base_dir, size, ["sensor_type", "value"], lanes=["sensor_type"]
        )

    def _check(self, messages_df: DataFrame) -> DataFrame:
        return validate_long_events(messages_df)

    def _view(self, buffers_df: DataFrame) -> DataFrame:
        def when_sensor(sensor_type: str, column: Column) -> Column:
            return when(col("sensor_type") == sensor_type, column)

        summary_df = buffers_df.groupBy("device_id").agg(
            max_by("value", when_sensor(SOUND, struct(*ARRIVAL_COLUMNS))).alias(
                "sound_current"
            ),
            max_by("value", when_sensor(DISTANCE, struct(*ARRIVAL_COLUMNS))).alias(
                "distance_current"
            ),
            avg(when_sensor(SOUND, col("value"))).alias("sound_mean"),
            avg(when_sensor(DISTANCE, col("value"))).alias("distance_mean"),
            F.max("message_count").alias("message_count"),
        )
        return summary_df.fillna(0.0)


class WideTrafficMonitor(BufferedView):
    """Each device's latest messages in wide format, with both channels forward-filled.

    A forward-filled value may come from long before the visible rows. Buffers are therefore keyed
    by which channels a message sets and hold one more row than the view, so each retains its
    visible rows and the last row before them.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        size: int = TRAFFIC_BUFFER_SIZE,
        zone: str = "UTC",
    ) -> None:
        flag_columns = [f"sets_{channel}" for channel in CHANNELS]
        super().__init__(
            spark,
            base_dir,
            size + 1,
            ["event_ts", *CHANNELS, *flag_columns],
            flag_columns,
        )
        self.size, self.zone = size, zone

    def _check(self, messages_df: DataFrame) -> DataFrame:
        channel_flags = {f"sets_{channel}": isnotnull(channel) for channel in CHANNELS}
        return validate_wide_events(
            messages_df, timed=True, zone=self.zone
        ).withColumns(channel_flags)

    def _view(self, buffers_df: DataFrame) -> DataFrame:
        filled_df = forward_fill_channels(
            SlicedSeries.of(buffers_df, DEVICE_KEYS, ARRIVAL_COLUMNS, short=True)
        )
        message_no = (col("message_count") - col("place") + 1).alias("message_no")
        latest_df = latest_k(filled_df, DEVICE_KEYS, ARRIVAL_COLUMNS, self.size)
        return latest_df.select("device_id", message_no, "event_ts", *CHANNELS)
