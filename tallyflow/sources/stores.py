"""Append-only Parquet tables with exactly-once batch writes.

A store is partitioned by date and then by batch. Rewriting a batch overwrites only its own
partitions, so a replay after a failure adds no duplicates. Any Parquet reader can read these
partitions.

A date's small files can be compacted into a few larger ones under ``_merged``. A compaction is
committed once its manifest of batches is written. From then on :class:`ParquetStore` reads it
instead of those batches, so a batch replayed after compaction is still read only once. A store
never deletes compacted batches; :meth:`ParquetStore.superseded` lists what can be deleted.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    left,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyflow.functions.times import format_iso
from tallyflow.session import get_parallelism
from tallyflow.sources.files import SMALL_PAGE_OPTIONS, HadoopPath
from tallyflow.sources.tables import MESSAGE_SCHEMA, SCHEMAS

BATCH_COLUMN = "batch"
EVENT_DATE_COLUMN = "event_date"
GENERATION_COLUMN = "generation"
_MERGED = "_merged"
_MERGED_BATCHES = "_batches.json"
_EVENT_HOUR = "event_hour"
_DEVICE_BUCKET = "device_bucket"
_NUM_DEVICE_BUCKETS = 2**16
# Maximum number of hours, and of device buckets per hour, in a lookup's pushdown predicate.
_MAX_LISTED_PARTITIONS = 48

STORED_VOLUMES_SCHEMA = "kafka_partition long, kafka_offset long, device_id string, read_at timestamp_ntz, volume int"


@dataclass(frozen=True)
class DatePartition:
    """A date partition with its latest compaction, if any, and the batches compacted into it."""

    root: str
    name: str
    generation: int | None
    absorbed: frozenset[str]

    @property
    def date(self) -> date:
        return date.fromisoformat(self.name.partition("=")[2])

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.name}"

    def merge_folder(self, generation: int) -> str:
        return f"{self.root}/{_MERGED}/{self.name}/{GENERATION_COLUMN}={generation}"

    def loose_batches(self, spark: SparkSession) -> list[str]:
        """List the names of the batch directories that have not been compacted yet."""
        return sorted(set(HadoopPath(spark, self.folder).children()) - self.absorbed)

    def merged(self, generation: int, batches: Iterable[str]) -> DatePartition:
        """Return a copy of this partition at ``generation``, with ``batches`` also compacted."""
        return DatePartition(
            self.root, self.name, generation, self.absorbed.union(batches)
        )

    def commit(self, spark: SparkSession) -> None:
        """Make this compaction visible to readers. Its data files must already be written."""
        manifest = HadoopPath(
            spark, f"{self.merge_folder(self.generation)}/{_MERGED_BATCHES}"
        )
        manifest.create_text(json.dumps(sorted(self.absorbed)))


@dataclass(frozen=True)
class ParquetStore:
    """An append-only table at ``path``, partitioned by the date of ``time_column`` if set."""

    path: str
    schema: str
    time_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def create(self, spark: SparkSession) -> ParquetStore:
        """Create the store as an empty table if it does not exist."""
        HadoopPath(spark, self.path).make_folder()
        return self

    @staticmethod
    def is_laid_out(entry_names: Sequence[str]) -> bool:
        """Return whether a directory with these entries is partitioned by date or has no data."""
        return all(
            name.startswith((f"{EVENT_DATE_COLUMN}=", "_", ".")) for name in entry_names
        )

    def append(self, rows: DataFrame, batch_id: str | int) -> None:
        """Append ``rows`` as batch ``batch_id``, overwriting any earlier attempt at that batch."""
        date_cols = (
            {EVENT_DATE_COLUMN: col(self.time_column).cast("date")}
            if self.time_column
            else {}
        )
        partition_cols = {**date_cols, BATCH_COLUMN: lit(str(batch_id))}
        _overwrite_partitions(
            rows.select(*self.columns).withColumns(partition_cols),
            self.path,
            *partition_cols,
        )

    def write_merges(self, rows: DataFrame) -> None:
        """Write compacted rows by ``event_date`` and ``generation``, without committing them."""
        _overwrite_partitions(
            rows, f"{self.path}/{_MERGED}", EVENT_DATE_COLUMN, GENERATION_COLUMN
        )

    def days(
        self, spark: SparkSession, first: date = date.min, last: date = date.max
    ) -> list[DatePartition]:
        """List the date partitions from ``first`` to ``last``, inclusive."""
        roots = (self.path, f"{self.path}/{_MERGED}")
        appended, compacted = (
            set(HadoopPath(spark, root).children()) for root in roots
        )

        def load_partition(name: str) -> DatePartition:
            generation = (
                max(self._generations(spark, name), default=None)
                if name in compacted
                else None
            )
            partition = DatePartition(self.path, name, generation, frozenset())
            if generation is None:
                return partition
            manifest = HadoopPath(
                spark, f"{partition.merge_folder(generation)}/{_MERGED_BATCHES}"
            )
            return partition.merged(generation, json.loads(manifest.read_text()))

        names = sorted(appended | compacted)
        return [
            load_partition(n)
            for n in names
            if f"{EVENT_DATE_COLUMN}={first}" <= n <= f"{EVENT_DATE_COLUMN}={last}"
        ]

    def scan(
        self, spark: SparkSession, first: date | None = None, last: date = date.max
    ) -> DataFrame:
        """Read the rows, including the ``event_date`` and ``batch`` partition columns.

        Given a date range, other partitions are pruned before file listing, so a job does not
        slow down as the store grows.
        """
        if first is None and not HadoopPath(spark, f"{self.path}/{_MERGED}").exists():
            return spark.read.schema(self._layout).parquet(self.path)
        partitions = self.days(spark, first or date.min, last)
        uncompacted_paths = []
        for partition in partitions:
            batches = partition.loose_batches(spark) if partition.absorbed else [""]
            uncompacted_paths += (f"{partition.folder}/{batch}" for batch in batches)
        return self.scan_folders(spark, partitions, uncompacted_paths)

    def scan_folders(
        self,
        spark: SparkSession,
        partitions: Sequence[DatePartition],
        uncompacted_paths: Sequence[str],
        *extra_cols: Column,
    ) -> DataFrame:
        """Read ``uncompacted_paths`` and the compacted files of ``partitions``, with ``extra_cols``."""
        compacted_paths = [
            p.merge_folder(p.generation) for p in partitions if p.absorbed
        ]

        def read_paths(base_path: str, paths: Sequence[str]) -> DataFrame:
            df = (
                spark.read.schema(self._layout)
                .option("basePath", base_path)
                .parquet(*paths)
            )
            return df.select(
                *self.columns, EVENT_DATE_COLUMN, BATCH_COLUMN, *extra_cols
            )

        uncompacted_df = read_paths(self.path, uncompacted_paths)
        return (
            uncompacted_df.union(read_paths(f"{self.path}/{_MERGED}", compacted_paths))
            if compacted_paths
            else uncompacted_df
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows without the partition columns. Raises if the store does not exist."""
        return self.scan(spark).select(*self.columns)

    def superseded(self, spark: SparkSession) -> list[str]:
        """List the directories superseded by compaction. Plain Parquet readers still need them."""
        paths = []
        for partition in self.days(spark):
            batches = partition.absorbed.intersection(
                HadoopPath(spark, partition.folder).children()
            )
            paths += (f"{partition.folder}/{batch}" for batch in sorted(batches))
            paths += map(
                partition.merge_folder,
                sorted(self._generations(spark, partition.name))[:-1],
            )
        return paths

    @property
    def _layout(self) -> str:
        date_field = f"{EVENT_DATE_COLUMN} date, " if self.time_column else ""
        return f"{self.schema}, {date_field}{BATCH_COLUMN} string"

    def _generations(self, spark: SparkSession, partition_name: str) -> list[int]:
        dir_names = HadoopPath(
            spark, f"{self.path}/{_MERGED}/{partition_name}"
        ).folders_holding(_MERGED_BATCHES)
        return [int(name.partition("=")[2]) for name in dir_names]


@dataclass(frozen=True)
class HourlyStore:
    """A store for history lookups from a stream, by ``device_id`` and ``time_column``.

    It is partitioned by hour and batch, and its files are sorted by device hash bucket. A lookup
    lists only the hours it needs and skips the Parquet pages of other devices and times.
    """

    path: str
    schema: str
    time_column: str

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def append(self, rows: DataFrame, batch_id: int, *metrics: Column) -> dict:
        """Append ``rows`` as batch ``batch_id``, overwriting any earlier attempt at that batch.

        Returns the values of ``metrics`` by name. These are aggregates observed during the write.
        """
        event_hour = _hour_partition(self.time_column)
        observation = Observation()
        sort_cols = {
            _EVENT_HOUR: event_hour,
            BATCH_COLUMN: lit(batch_id),
            _DEVICE_BUCKET: _device_bucket(),
        }
        output_df = rows.select(*self.columns).withColumns(sort_cols)
        # Range partitioning gives a backlog about one file per hour, but splits a busy hour
        # across all tasks.
        output_df = output_df.repartitionByRange(
            get_parallelism(rows.sparkSession), *sort_cols, self.time_column
        )
        if metrics:
            # Observe after the shuffle; otherwise Spark drops the observation for an empty batch.
            output_df = output_df.observe(observation, *metrics)
        output_df = output_df.sortWithinPartitions(*sort_cols, self.time_column)
        _overwrite_partitions(
            output_df, self.path, _EVENT_HOUR, BATCH_COLUMN, **SMALL_PAGE_OPTIONS
        )
        return observation.get if metrics else {}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows without the partition and bucket columns."""
        return self.scan(spark).select(*self.columns)

    def scan(
        self,
        spark: SparkSession,
        first: datetime = datetime.min,
        last: datetime = datetime.max,
    ) -> DataFrame:
        """Read the hour partitions covering ``first`` to ``last``, including the ``batch`` column."""
        lower, upper = (
            f"{_EVENT_HOUR}={ts.isoformat(timespec='hours')}" for ts in (first, last)
        )
        partition_names = HadoopPath(spark, self.path).children()
        selected_names = [name for name in partition_names if lower <= name <= upper]
        if last == datetime.max:
            # Years after 9999 are written with a plus sign, which sorts before the digits.
            selected_names += (
                name for name in partition_names if name.startswith(f"{_EVENT_HOUR}=+")
            )
        return self._read_hours(spark, selected_names)

    def scan_around(self, ranges_df: DataFrame) -> DataFrame:
        """Read the rows from ``first`` to ``last`` for each ``device_id`` in ``ranges_df``.

        The result may include extra rows. Each range must end within the hour in which it starts.
        """
        spark = ranges_df.sparkSession
        bucket_set = collect_set(_device_bucket())
        hours_df = ranges_df.groupBy(_hour_partition("first")).agg(
            F.min("first"),
            F.max("last"),
            when(size(bucket_set) <= _MAX_LISTED_PARTITIONS, bucket_set),
        )
        existing_partitions = set(HadoopPath(spark, self.path).children())
        predicates = {}
        for hour, first, last, buckets in hours_df.collect():
            bucket_filter = " OR ".join(
                f"{_DEVICE_BUCKET} = {bucket}" for bucket in buckets or ()
            )
            time_filter = f"{self.time_column} BETWEEN TIMESTAMP_NTZ '{first}' AND TIMESTAMP_NTZ '{last}'"
            predicates[f"{_EVENT_HOUR}={hour}"] = (
                f"{time_filter} AND ({bucket_filter or 'true'})"
            )
        df = self._read_hours(
            spark, sorted(existing_partitions.intersection(predicates))
        )
        return (
            df.filter(" OR ".join(predicates.values()))
            if 0 < len(predicates) <= _MAX_LISTED_PARTITIONS
            else df
        )

    def _read_hours(
        self, spark: SparkSession, partition_names: Sequence[str]
    ) -> DataFrame:
        read_schema = f"{self.schema}, {_DEVICE_BUCKET} int, {_EVENT_HOUR} string, {BATCH_COLUMN} long"
        reader = spark.read.schema(read_schema)
        if partition_names:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in partition_names))


def _hour_partition(time_column: str) -> Column:
    return left(format_iso(col(time_column)), lit(len("yyyy-MM-ddTHH")))


def _device_bucket() -> Column:
    return pmod(xxhash64("device_id"), lit(_NUM_DEVICE_BUCKETS)).cast("int")


def _overwrite_partitions(
    rows: DataFrame, path: str, *partition_by: str, **options: str
) -> None:
    writer = rows.write.options(partitionOverwriteMode="dynamic", **options)
    writer.partitionBy(*partition_by).parquet(path, mode="overwrite")


def volume_store(path: str) -> ParquetStore:
    """Return the store for noise readings, identified by Kafka partition and offset."""
    return ParquetStore(path, STORED_VOLUMES_SCHEMA, "read_at")


def sensor_store(path: str) -> ParquetStore:
    """Return the store for traffic readings and their message lineage."""
    return ParquetStore(path, SCHEMAS["sensor_readings"], "event_ts")


def create_quarantine_store(path: str) -> ParquetStore:
    """Return the store for raw rejected messages and their rejection ``reason``."""
    return ParquetStore(path, f"{MESSAGE_SCHEMA}, reason string")
