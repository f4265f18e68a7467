"""Corpus table readers and column expressions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tallyflow.sources.tables import repartition_small_file, table_path


def read_documents(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read all columns of the ``documents`` table.

    Set ``spread`` to repartition a small input before expensive per-document processing.
    """
    path = table_path(data_dir, "documents")
    documents = spark.read.parquet(path)
    return repartition_small_file(documents, path) if spread else documents


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id``, ``quality`` and ``toxic`` for the labelled documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def document_key() -> Column:
    """Hash ID and text into a 128-bit key that distinguishes documents with null or shared IDs."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return unhex(md5(concat_ws(":", doc_id, text_or_empty()))).alias("key")


def row_struct() -> Column:
    """Wrap all columns in a struct to avoid name collisions with helper columns."""
    return struct("*").alias("row")


def row_tiebreaker() -> Column:
    """Hash the :func:`row_struct` column into an arbitrary but deterministic final tiebreaker."""
    return xxhash64(to_json("row"))


def cv_fold(num_folds: int) -> Column:
    """Assign a cross-validation fold from the CRC32 of ``doc_id``; null if the ID is null."""
    return crc32(col("doc_id").cast("string")) % num_folds
