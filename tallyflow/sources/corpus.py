"""Reader for directories of UTF-8 text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def read_corpus(spark: SparkSession, path: str, whole_files: bool = True) -> DataFrame:
    """Read ``(file, text)`` rows: one per file, or one per line if ``whole_files`` is false.

    Sentence splitting needs whole files because sentences can span lines. Words cannot, and
    reading by line lets Spark split a large file across tasks.
    """
    text_df = spark.read.text(path, wholetext=whole_files, recursiveFileLookup=True)
    return text_df.select(
        col("_metadata.file_path").alias("file"), col("value").alias("text")
    )
