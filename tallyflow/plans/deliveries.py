"""Jobs that load a CSV delivery of the film datasets, or merge it into the stored tables."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    when,
)

from tallyflow.operators.deliveries import (
    LAYOUTS,
    validate_lines,
    validate_stored_ratings,
    parse_delivered_dataset,
    parse_delivered_by_movie,
    parse_delivered_ratings,
    merge_by_movie,
    merge_ratings,
)
from tallyflow.operators.messages import accepted, rejected
from tallyflow.operators.ratings import USER_MOVIE_KEY
from tallyflow.operators.series import SlicedSeries, row_number
from tallyflow.session import cached, materialize, run_concurrently
from tallyflow.sources.results import ResultTable
from tallyflow.sources.stores import ParquetStore
from tallyflow.sources.tables import write_table

_LINEAGE_COLUMNS = ("file_name", "line_no")
# Saved with each table version written by a merge, marking it as validated and deduplicated by key.
_CLEAN_METADATA = {"clean": True}


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV files, such as ``ratings-0001.csv``, as numbered lines.

    The file name prefix determines the dataset. Large files are split across multiple tasks.
    """
    lines = spark.read.text(folder, pathGlobFilter="*.csv").select(
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    lines_by_file = SlicedSeries.of(
        materialize(lines), ["file_name"], ["block", "place"]
    )
    dataset = regexp_extract("file_name", "^[a-z]*", 0).alias("dataset")
    return (
        lines_by_file.add(line_no=row_number())
        .to_df()
        .select(*_LINEAGE_COLUMNS, dataset, "line")
    )


def load_delivery(lines: DataFrame, output_folder: str) -> dict[str, DataFrame]:
    """Write a typed table per dataset and invalid lines to ``quarantine``, overwriting each.

    Returns the written tables by name.
    """
    rejected_line = when(isnotnull("reason"), col("line"))
    with cached(
        validate_lines(lines).withColumn("line", rejected_line)
    ) as validated_df:
        tables = {
            name: accepted(validated_df)
            .filter(col("dataset") == name)
            .select(*_LINEAGE_COLUMNS, *layout)
            for name, layout in LAYOUTS.items()
        }
        tables["quarantine"] = rejected(validated_df).select(
            *_LINEAGE_COLUMNS, "dataset", "line", "reason"
        )
        write_tasks = (
            functools.partial(write_table, table, f"{output_folder}/{name}")
            for name, table in tables.items()
        )
        return dict(zip(tables, run_concurrently(lines.sparkSession, *write_tasks)))


def get_line_statuses(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the loaded tables into one row per line, with ``status`` ``ok`` or a reject reason."""
    statuses = tables["quarantine"].select(
        *_LINEAGE_COLUMNS, "dataset", col("reason").alias("status")
    )
    for name in LAYOUTS:
        loaded_df = tables[name].withColumns(
            {"dataset": lit(name), "status": lit("ok")}
        )
        statuses = statuses.unionByName(loaded_df, allowMissingColumns=True)
    return statuses


def get_ratings_table(spark: SparkSession, path: str) -> ResultTable:
    """Return the target table for ratings upserts. Use ``replace`` for a full load."""
    return ResultTable(spark, path, USER_MOVIE_KEY)


def get_movies_table(spark: SparkSession, path: str) -> ResultTable:
    """Return the target table for movie or link upserts. Use ``replace`` for a full load."""
    return ResultTable(spark, path, ["movie_id"])


def upsert_ratings(
    table: ResultTable, lines: DataFrame, quarantine_path: str, outcomes: bool = True
) -> DataFrame:
    """Upsert delivered ratings into ``table`` and return all its rows with their ``outcome``.

    A full load may contain duplicate or invalid ratings, so the first merge after one cleans and
    rewrites the whole table. Later merges write only changed rows. If ``outcomes`` is false, that
    column is omitted, so a full rewrite need not track each stored rating alongside the latest.
    """
    version = table.version() + 1
    incoming_df = _materialize_checked_lines(parse_delivered_ratings(lines))
    is_clean = table.notes() == _CLEAN_METADATA
    existing_df = (
        table.lookup(accepted(incoming_df), before=version)
        if is_clean
        else table.read()
    )
    rejects_path = f"{quarantine_path}/version={version}"

    def merge_candidates(candidates: DataFrame) -> DataFrame:
        latest_df = merge_ratings(candidates)
        return latest_df if outcomes or is_clean else latest_df.drop("outcome")

    merged_df = _merge(
        validate_stored_ratings(existing_df),
        incoming_df,
        merge_candidates,
        rejects_path,
    )
    if is_clean:
        merged_df = _apply_changes(table, merged_df, version)
    else:
        table.replace(merged_df.drop("outcome"), version, _CLEAN_METADATA)
    return merged_df if outcomes else merged_df.drop("outcome")


def upsert_movies(
    table: ResultTable, lines: DataFrame, quarantine_path: str, dataset: str = "movies"
) -> DataFrame:
    """Upsert delivered ``movies`` or ``links`` and return all rows with their ``outcome``."""
    version = table.version() + 1
    incoming_df = _materialize_checked_lines(parse_delivered_by_movie(lines, dataset))
    existing_df = table.lookup(accepted(incoming_df), before=version)
    merge_fn = functools.partial(merge_by_movie, dataset=dataset)
    merged_df = _merge(
        existing_df, incoming_df, merge_fn, f"{quarantine_path}/version={version}"
    )
    return _apply_changes(table, merged_df, version)


def insert_new_tags(
    store: ParquetStore, lines: DataFrame, quarantine_path: str
) -> None:
    """Append the distinct delivered tags not yet in ``store``, using null-safe equality."""
    validated_df = _materialize_checked_lines(
        parse_delivered_dataset(lines, "tags")
    ).withColumnRenamed("epoch", "tag_epoch")
    batch_id = uuid.uuid4().hex
    write_table(rejected(validated_df), f"{quarantine_path}/batch={batch_id}")
    existing_df = store.read(lines.sparkSession).withColumn("is_stored", lit(True))
    candidates = accepted(validated_df).select(*store.columns, lit(False))
    is_stored = F.max("is_stored").alias("is_stored")
    tags = existing_df.union(candidates).groupBy(*store.columns).agg(is_stored)
    store.append(materialize(tags.filter(~col("is_stored"))), batch_id)


def _materialize_checked_lines(validated_df: DataFrame) -> DataFrame:
    """Materialize validated lines for reuse, keeping the raw text only for rejected rows."""
    return materialize(
        validated_df.withColumn("line", when(isnotnull("reason"), col("line")))
    )


def _merge(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    rejects_path: str,
) -> DataFrame:
    """Merge existing and incoming rows, and quarantine the rejected ones.

    Rejects are written before the table is updated, so no stored row is silently dropped.
    """
    candidates = existing_df.unionByName(incoming_df, allowMissingColumns=True)
    merged_df, _ = run_concurrently(
        existing_df.sparkSession,
        lambda: materialize(merge_fn(candidates)),
        lambda: write_table(rejected(candidates), rejects_path),
    )
    return merged_df


def _apply_changes(table: ResultTable, merged_df: DataFrame, version: int) -> DataFrame:
    changes = merged_df.filter(col("outcome") != "kept")
    table.upsert(changes.drop("outcome"), version, _CLEAN_METADATA)
    outcomes = changes.select(*table.keys, "outcome")
    return (
        table.read(version)
        .join(outcomes, table.keys, "left")
        .fillna("kept", ["outcome"])
    )
