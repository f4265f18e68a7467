"""Text processing jobs: a stage-by-stage report per text, and corpus word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators.text import stage_report, word_counts
from tallyflow.sources.corpus import read_corpus
from tallyflow.sources.csv_files import write_csv
from tallyflow.sources.tables import write_table


def run_stage_report(texts: DataFrame, key_col: str, output_folder: str) -> DataFrame:
    """Write the ``stage_report`` table, overwriting existing output, and return it."""
    return write_table(stage_report(texts, key_col), f"{output_folder}/stage_report")


def run_word_counts(
    spark: SparkSession, corpus_folder: str, output_folder: str
) -> DataFrame:
    """Count the words of a folder of text files into ``word_counts.csv``, sorted by word."""
    counts = word_counts(read_corpus(spark, corpus_folder, whole_files=False))
    return write_csv(counts.orderBy("word"), f"{output_folder}/word_counts.csv")
