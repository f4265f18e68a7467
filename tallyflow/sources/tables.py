"""Schemas of the input datasets, with batch and streaming Parquet readers."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

from tallyflow.session import get_parallelism
from tallyflow.sources.files import HadoopPath

MESSAGE_SCHEMA = (
    "topic string, kafka_partition long, kafka_offset long, device_id string, "
    "logged_at timestamp_ntz, payload binary"
)
SCHEMAS = {
    "documents": "doc_id long, text string, lang string",
    "film_quotes": "quote_id long, text string",
    "movies": "movie_id long, title string, genres string",
    "movie_ratings": "user_id long, movie_id long, rating double, rating_epoch long",
    "movie_tags": "user_id long, movie_id long, tag string, tag_epoch long",
    "movie_links": "movie_id long, external_id string",
    "csv_lines": "file_name string, line_no long, dataset string, line string",
    "board_samples": (
        "sample_id long, device_id string, sampled_at timestamp_ntz, echo_us long, sound int"
    ),
    "serial_lines": (
        "line_id long, device_id string, board string, captured_at timestamp_ntz, raw_line binary"
    ),
    "volume_messages": MESSAGE_SCHEMA,
    "sensor_messages": MESSAGE_SCHEMA,
    "volume_readings": "reading_id long, device_id string, read_at timestamp_ntz, volume int",
    "sensor_readings": (
        "topic string, kafka_partition long, kafka_offset long, device_id string, "
        "sensor_type string, value double, event_ts timestamp_ntz, received_at timestamp_ntz"
    ),
}

_ROW_GROUP_BYTES = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of dataset ``name``, which may be a Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a dataset.

    Set ``spread`` before expensive per-row work; see :func:`repartition_small_file`.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_small_file(df, path) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a dataset as a file stream."""
    path = table_path(data_dir, name)
    stream_df = stream_parquet(spark, path, SCHEMAS[name])
    return repartition_small_file(stream_df, path) if spread else stream_df


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    bounded: bool = True,
) -> DataFrame:
    """Stream a single Parquet file, or the files that arrive in a directory, oldest first.

    If ``bounded``, a large backlog is split into micro-batches small enough to cache.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bounded:
        reader = reader.option(
            "maxBytesPerTrigger", get_parallelism(spark) * _ROW_GROUP_BYTES
        )
    if HadoopPath(spark, path).file_size() is not None:
        # The file source accepts only directories and globs, so turn the file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def repartition_small_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if ``path`` is a single file with too few row groups to use all cores.

    Directories and large files are not repartitioned, so this adds no shuffle at scale.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_size = HadoopPath(df.sparkSession, path).file_size()
    return (
        df
        if file_size is None or file_size >= num_cores * _ROW_GROUP_BYTES
        else df.repartition(num_cores)
    )


def create_literal_df(
    spark: SparkSession, records: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples.

    Unlike ``createDataFrame``, this runs no Python on the executors.
    """
    field_names = StructType.fromDDL(schema).names
    records_json = json.dumps(
        [dict(zip(field_names, record)) for record in records], default=str
    )
    records_col = from_json(lit(records_json), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(records_col))


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the written table."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
