"""Store maintenance jobs: backfill, deduplication and small-file compaction."""

from __future__ import annotations

import math
import uuid
from datetime import date, timedelta
from posixpath import normpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnull, lit, pmod, xxhash64

from tallyflow.operators.messages import accepted, validate_stored_events, rejected
from tallyflow.operators.replays import GREATEST_STEP, LEAST_LENGTH, mark_replays
from tallyflow.operators.store_health import (
    MESSAGE_KEY,
    deduplicate_messages,
    find_missing_messages,
)
from tallyflow.session import materialize, run_concurrently
from tallyflow.sources.history import ReadingsSource, read_time_range
from tallyflow.sources.stores import (
    BATCH_COLUMN,
    EVENT_DATE_COLUMN,
    GENERATION_COLUMN,
    ParquetStore,
    create_quarantine_store,
    sensor_store,
    volume_store,
)
from tallyflow.sources.tables import create_literal_df, write_table
from tallyflow.sources.topics import Topic

TARGET_FILE_BYTES = 128 * 2**20
_COMPACTION_REPORT_SCHEMA = "event_date date, rows_before long, files_before long, rows_after long, files_after long"


def catch_up(
    spark: SparkSession,
    topic: Topic,
    store_path: str,
    quarantine_path: str,
    long_fractions: bool = True,
) -> DataFrame:
    """Backfill the topic's retained messages that are neither stored nor quarantined yet.

    Missing messages are found from the table contents rather than checkpointed offsets, so the job
    also fills gaps below the latest stored offset and is safe to retry after any failure. A writer
    that later resumes from an older checkpoint writes duplicates, which :func:`compact` removes.
    Returns the store's rows, with ``added`` true for those written by this run.
    """
    store = sensor_store(store_path)
    quarantine_store = create_quarantine_store(quarantine_path).create(spark)
    processed_keys = (
        store.read(spark)
        .select(*MESSAGE_KEY)
        .union(quarantine_store.read(spark).select(*MESSAGE_KEY))
    )
    missing_df = find_missing_messages(topic.read(spark), processed_keys)
    validated_df = materialize(validate_stored_events(missing_df, long_fractions))
    batch_id = f"catch-up-{uuid.uuid4().hex}"
    run_concurrently(
        spark,
        lambda: store.append(accepted(validated_df), batch_id),
        lambda: quarantine_store.append(rejected(validated_df), batch_id),
    )
    return store.scan(spark).select(
        *store.columns, (col(BATCH_COLUMN) == batch_id).alias("added")
    )


def compact(spark: SparkSession, store_path: str, output_folder: str) -> DataFrame:
    """Deduplicate stored messages into the ``compacted`` table, partitioned by event date.

    Overwrites existing output and leaves the source store unchanged. Returns the written table.
    """
    readings = deduplicate_messages(sensor_store(store_path).read(spark))
    with_date_df = readings.withColumn(EVENT_DATE_COLUMN, col("event_ts").cast("date"))
    # Rebalance so that a small date gets one file and a skewed date is split across many tasks.
    rebalanced_df = with_date_df.hint("rebalance", EVENT_DATE_COLUMN)
    return write_table(
        rebalanced_df, f"{output_folder}/compacted", EVENT_DATE_COLUMN
    ).drop(EVENT_DATE_COLUMN)


def remove_replays(
    spark: SparkSession,
    source: ReadingsSource,
    output_folder: str,
    max_step: timedelta = GREATEST_STEP,
    min_length: int = LEAST_LENGTH,
) -> DataFrame:
    """Split the noise readings into the ``clean`` and ``replayed`` tables.

    Duplicates written by a restarted writer would inflate breach counts, so they go to
    ``replayed``, with ``replay_of`` identifying the original reading. Overwrites existing output
    and leaves ``source`` unchanged. Returns the union of both written tables. Raises ValueError if
    ``source`` is one of the output paths.
    """
    clean_path = f"{output_folder}/clean"
    replayed_path = f"{output_folder}/replayed"
    if isinstance(source, str) and normpath(source) in map(
        normpath, (clean_path, replayed_path)
    ):
        raise ValueError(f"{source} would be replaced; choose another output folder")
    readings = read_time_range(spark, source, volume_store)
    flagged_df = materialize(mark_replays(readings, max_step, min_length))
    is_original = isnull("replay_of")
    clean_df, replayed_df = run_concurrently(
        spark,
        lambda: write_table(
            flagged_df.filter(is_original).drop("replay_of"), clean_path
        ),
        lambda: write_table(flagged_df.filter(~is_original), replayed_path),
    )
    return clean_df.unionByName(replayed_df, allowMissingColumns=True)


def compact_small_files(
    spark: SparkSession,
    store: ParquetStore,
    cutoff_date: date,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact date partitions before ``cutoff_date`` in place into files of about ``target_bytes``.

    Rows are unchanged, and writers can keep appending, including late data for compacted dates.
    Partitions with no new batches since their last compaction are skipped. Each partition is
    committed separately once its row count is verified, so an interrupted run is safe to retry.
    Only one compaction may run at a time. Returns each compacted date's row and file counts, before
    and after.
    """
    closed_partitions = store.days(spark, last=cutoff_date - timedelta(days=1))
    pending_batches = {
        day: batches
        for day in closed_partitions
        if (batches := day.loose_batches(spark))
    }
    if not pending_batches:
        return create_literal_df(spark, [], _COMPACTION_REPORT_SCHEMA)

    def collect_partition_stats(df: DataFrame) -> dict[date, tuple[int, int, int]]:
        file_stats = df.groupBy(EVENT_DATE_COLUMN, "file_path", "file_size").count()
        totals = file_stats.groupBy(EVENT_DATE_COLUMN).agg(
            F.sum("count"), count("*"), F.sum("file_size")
        )
        return {row[0]: row[1:] for row in totals.collect()}

    metadata_cols = (col("_metadata.file_path"), col("_metadata.file_size"))
    batch_paths = [
        f"{day.folder}/{batch}"
        for day, batches in pending_batches.items()
        for batch in batches
    ]
    source_df = store.scan_folders(
        spark, list(pending_batches), batch_paths, *metadata_cols
    )
    stats_before = collect_partition_stats(source_df)
    generation = 1 + max(day.generation or 0 for day in pending_batches)

    target_file_counts = (
        (day, math.ceil(size / target_bytes))
        for day, (*_, size) in stats_before.items()
    )
    files_per_date = create_literal_df(
        spark, target_file_counts, "event_date date, files int"
    )
    file_bucket = pmod(xxhash64(*store.columns, BATCH_COLUMN), col("files"))
    store.write_merges(
        source_df.join(broadcast(files_per_date), EVENT_DATE_COLUMN)
        .repartition(EVENT_DATE_COLUMN, file_bucket)
        .select(
            *store.columns,
            BATCH_COLUMN,
            EVENT_DATE_COLUMN,
            lit(generation).alias(GENERATION_COLUMN),
        )
        .sortWithinPartitions(EVENT_DATE_COLUMN, GENERATION_COLUMN, store.time_column)
    )
    compacted_partitions = [
        day.merged(generation, batches) for day, batches in pending_batches.items()
    ]
    stats_after = collect_partition_stats(
        store.scan_folders(spark, compacted_partitions, [], *metadata_cols)
    )
    for day in compacted_partitions:
        if stats_after[day.date][0] != stats_before[day.date][0]:
            raise RuntimeError(f"the merge of {day.folder} has another number of rows")
        day.commit(spark)
    report_rows = (
        (day, *stats_before[day][:2], *stats_after[day][:2])
        for day in sorted(stats_before)
    )
    return create_literal_df(spark, report_rows, _COMPACTION_REPORT_SCHEMA)
