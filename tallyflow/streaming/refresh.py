"""Incrementally refreshed traffic analysis over a sliding lookback window."""

from __future__ import annotations

import functools
import threading
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.times import bucket_start, timestamp_ntz_lit
from tallyflow.operators.correlation import group_blocks, pair_blocks
from tallyflow.operators.distributions import merge_value_counts
from tallyflow.operators.traffic import TrafficAnalysis, count_hourly_values
from tallyflow.sensors import LOOKBACK_HOURS, NOISE_FLOOR, DEVICE_KEYS
from tallyflow.session import cached, run_concurrently
from tallyflow.sources.results import ResultTable
from tallyflow.sources.stores import BATCH_COLUMN, HourlyStore
from tallyflow.sources.tables import SCHEMAS
from tallyflow.streaming.runner import TriggerInterval, for_each_batch

REFRESH_PERIOD = "10 seconds"
SECTIONS = {
    "statistics": TrafficAnalysis.statistics,
    "histograms": TrafficAnalysis.histograms,
    "band_shares": TrafficAnalysis.band_shares,
    "hourly_profile": TrafficAnalysis.hourly_profile,
    "correlation": TrafficAnalysis.correlation,
}

# Pair statistics are stored per device and tumbling window. The length must divide an hour evenly.
_WINDOW_MINUTES = 5
_WINDOW_KEYS = ["device_id", "stretch_start"]


class RefreshedTrafficReport:
    """Appends readings to ``store`` and overwrites one table per section on each refresh.

    The reference time is the maximum ``received_at`` so far, written to every table as ``as_of``,
    so replays are deterministic. Refreshes are incremental and do not rescan the full lookback:
    value counts add new readings and subtract expired ones, and a device's pairs are recomputed
    only for the tumbling windows that contain those readings.

    A refresh is committed when its :meth:`settings` are written, after all sections. If a report is
    started with settings that differ from the saved ones, it is first rebuilt from the store.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        hours: float = LOOKBACK_HOURS,
        floor: float = NOISE_FLOOR,
    ) -> None:
        self.spark = spark
        self.hours = hours
        self.floor = floor
        self.checkpoint = f"{base_dir}/checkpoint"
        self.store = HourlyStore(
            f"{base_dir}/readings", SCHEMAS["sensor_readings"], "event_ts"
        )
        self._settings = ResultTable(spark, f"{base_dir}/settings")
        self._counts = ResultTable(spark, f"{base_dir}/state/counts")
        self._blocks = ResultTable(spark, f"{base_dir}/state/blocks")
        self._tables = {
            name: ResultTable(spark, f"{base_dir}/{name}") for name in SECTIONS
        }
        self._one_at_a_time = threading.Lock()

    def start(
        self, readings: DataFrame, period: TriggerInterval = REFRESH_PERIOD
    ) -> StreamingQuery:
        """Consume a stream of traffic readings, refreshing the report on each micro-batch."""
        self.retune(self.hours, self.floor)
        stream_df = readings.select(*self.store.columns)
        return for_each_batch(stream_df, self._refresh, self.checkpoint, period)

    def retune(self, hours: float, floor: float) -> None:
        """Apply these settings to both stored and future readings. Safe while the query runs."""
        with self._one_at_a_time:
            self.hours, self.floor, last_commit = hours, floor, self._last()
            if last_commit and (last_commit.hours, last_commit.floor) != (hours, floor):
                self._rebuild(last_commit)

    def read(self, section: str = "statistics") -> DataFrame:
        """Return one of ``SECTIONS`` as of the last committed refresh."""
        version = self._settings.version()
        return self._tables[section].read(-1 if version is None else version)

    def settings(self) -> DataFrame:
        """Return one row with the report's ``hours``, ``floor``, ``as_of`` and last ``batch``."""
        return self._settings.read()

    def _last(self) -> Row | None:
        return None if self._settings.version() is None else self.settings().first()

    def _oldest(self, as_of: datetime | None) -> datetime | None:
        """Return the start of the lookback, or ``None`` before the first reading has arrived."""
        return as_of and as_of - timedelta(hours=self.hours)

    def _covered(self, as_of: datetime | None) -> Column:
        return col("event_ts") >= timestamp_ntz_lit(self._oldest(as_of))

    def _stored(
        self, as_of: datetime | None, until: datetime = datetime.max
    ) -> DataFrame:
        """Scan the stored hours from the start of the lookback through the hour of ``until``."""
        return self.store.scan(self.spark, self._oldest(as_of) or datetime.max, until)

    def _summaries(
        self, readings: DataFrame, as_of: datetime | None
    ) -> tuple[DataFrame, DataFrame]:
        lookback_df = readings.filter(self._covered(as_of))
        return count_hourly_values(lookback_df, self.floor), _pair_blocks_by_window(
            lookback_df
        )

    def _rebuild(self, last_commit: Row) -> None:
        """Recompute the counts. Pairs ignore the floor, so windows in both lookbacks are reused."""
        as_of = last_commit.as_of
        is_committed = col(BATCH_COLUMN) <= last_commit.batch
        stored_df = self._stored(as_of).filter(is_committed)
        counts_df, blocks_df = self._summaries(stored_df, as_of)
        if as_of:
            overlap_start = as_of - timedelta(hours=min(self.hours, last_commit.hours))
            # Incremental refreshes join on device_id, so blocks with a null key may be stale.
            has_device = isnotnull("device_id")
            is_reusable = has_device & (
                col("stretch_start") >= timestamp_ntz_lit(overlap_start)
            )
            older_df = self._stored(as_of, overlap_start).filter(
                is_committed & has_device
            )
            _, recomputed_df = self._summaries(
                older_df.union(stored_df.filter(~has_device)), as_of
            )
            reused_df = self._blocks.read(self._settings.version()).filter(is_reusable)
            blocks_df = reused_df.union(recomputed_df.filter(~is_reusable))
        self._publish(counts_df, blocks_df, as_of, last_commit.batch)

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._one_at_a_time:
            last_commit = self._last()
            if last_commit and last_commit.batch >= batch_id:
                return
            previous_as_of = last_commit and last_commit.as_of
            as_of_expr = greatest(
                F.max("received_at"), timestamp_ntz_lit(previous_as_of)
            ).alias("now")
            as_of = self.store.append(batch_df, batch_id, as_of_expr)["now"]
            if previous_as_of is None:
                # The first batch may be a large backlog, so read from the store to prune old hours.
                recent_df = self._stored(as_of).filter(col(BATCH_COLUMN) == batch_id)
                self._publish(*self._summaries(recent_df, as_of), as_of, batch_id)
            else:
                self._slide(
                    batch_df.filter(self._covered(as_of)),
                    batch_id,
                    previous_as_of,
                    as_of,
                )

    def _slide(
        self,
        new_df: DataFrame,
        batch_id: int,
        previous_as_of: datetime,
        as_of: datetime,
    ) -> None:
        version = self._settings.version()
        window_duration = timedelta(minutes=_WINDOW_MINUTES)
        expired_df = (
            self.store.scan(
                self.spark, self._oldest(previous_as_of), self._oldest(as_of)
            )
            .filter(
                self._covered(previous_as_of)
                & ~self._covered(as_of)
                & (col(BATCH_COLUMN) < batch_id)
            )
            .select(*new_df.columns)
        )
        added_df, removed_df = (
            count_hourly_values(df, self.floor) for df in (new_df, expired_df)
        )
        signed_counts_df = (
            self._counts.read(version)
            .union(added_df)
            .union(removed_df.withColumn("n", -col("n")))
        )
        counts_df = merge_value_counts(
            signed_counts_df, ["device_id", "sensor_type", "hour_of_day"]
        ).filter("n > 0")

        window_start = col("stretch_start")
        with cached(
            _with_window_start(new_df.union(expired_df))
            .select(*_WINDOW_KEYS)
            .distinct()
        ) as changed_keys_df:
            time_ranges_df = changed_keys_df.withColumns(
                {"first": window_start, "last": window_start + window_duration}
            )
            time_ranges_df = time_ranges_df.filter(
                col("last") > timestamp_ntz_lit(self._oldest(as_of))
            )
            recomputed_df = _pair_blocks_by_window(
                self.store.scan_around(time_ranges_df).filter(self._covered(as_of))
            )
            unchanged_df = self._blocks.read(version).join(
                changed_keys_df, _WINDOW_KEYS, "left_anti"
            )
            self._publish(
                counts_df,
                unchanged_df.union(recomputed_df.join(changed_keys_df, _WINDOW_KEYS)),
                as_of,
                batch_id,
            )

    def _publish(
        self,
        counts_df: DataFrame,
        blocks_df: DataFrame,
        as_of: datetime | None,
        batch_id: int,
    ) -> None:
        # An interrupted refresh may have left uncommitted versions, written with other settings.
        state_tables = (self._counts, self._blocks)
        version = 1 + max(
            (v for table in state_tables if (v := table.version()) is not None),
            default=-1,
        )
        run_concurrently(
            self.spark,
            lambda: self._counts.replace(counts_df, version),
            lambda: self._blocks.replace(blocks_df, version),
        )
        device_blocks_df = group_blocks(self._blocks.read(version), DEVICE_KEYS)
        analysis = TrafficAnalysis(
            self._counts.read(version), device_blocks_df, self.floor
        )

        def write_section(name: str) -> None:
            section_df = SECTIONS[name](analysis).withColumn(
                "as_of", timestamp_ntz_lit(as_of)
            )
            self._tables[name].replace(section_df, version)

        run_concurrently(
            self.spark, *(functools.partial(write_section, name) for name in SECTIONS)
        )
        values = {
            "hours": float(self.hours),
            "floor": float(self.floor),
            "batch": batch_id,
        }
        columns = (lit(value).alias(name) for name, value in values.items())
        settings_df = self.spark.range(1, numPartitions=1).select(
            *columns, timestamp_ntz_lit(as_of).alias("as_of")
        )
        self._settings.replace(settings_df, version)


def _with_window_start(readings: DataFrame) -> DataFrame:
    window_start = bucket_start(col("event_ts"), f"{_WINDOW_MINUTES} minutes")
    return readings.withColumn("stretch_start", window_start)


def _pair_blocks_by_window(readings: DataFrame) -> DataFrame:
    return pair_blocks(_with_window_start(readings), keys=_WINDOW_KEYS)
