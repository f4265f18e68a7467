"""SparkSession setup, tuning settings and the shared working directory for jobs."""

from __future__ import annotations

import atexit
import functools
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# These settings do not affect results, so sessions without them also work.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # State for running aggregates never expires, so store it on disk with RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming and iterative fitting replan the same queries repeatedly. Reduce that overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@dataclass(frozen=True)
class IntSetting:
    """An integer setting read from the session configuration, with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with fewer rows than this are not worth splitting across tasks.
MIN_SLICE_ROWS = IntSetting("spark.tallyflow.minSliceRows", 50_000)
# Maximum number of slices per table, which also bounds the size of sample and carry-over tables.
MAX_SLICES = IntSetting("spark.tallyflow.maxSlices", 16_384)
# A lookup table with more rows than this is shuffled, not broadcast.
MAX_BROADCAST_ROWS = IntSetting("spark.tallyflow.maxBroadcastRows", 200_000)
# Rows per task in each micro-batch, for streams that can control their batch size.
BATCH_ROWS_PER_TASK = IntSetting("spark.tallyflow.batchRowsPerTask", 2_000_000)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``RECOMMENDED_CONF``, which only ``conf`` overrides.

    If ``master`` is omitted, the master passed to spark-submit is used.
    """
    builder = SparkSession.builder.appName("tallyflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's parent directory to the ``PYTHONPATH`` of the executors' Python workers."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    removed when the process exits.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@functools.cache
def _get_local_temp_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tallyflow-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its upstream shuffle files.

    Spark retains shuffle files until the JVM garbage-collects their plan, so a multi-step job would
    otherwise need disk space for all steps at once. Shuffles that feed a broadcast are not cleaned.
    """
    checkpointed_df = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. Lost cache blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def kept_in_place(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` so that joins reuse its partitioning, and delete its shuffle files on exit."""
    with cached(df):
        # The planner only sees a cached table's partitioning after the cache is materialized.
        df.count()
        rdd = df.rdd
        yield df
    rdd.cleanShuffleDependencies(blocking=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that stragglers do not leave executors idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
