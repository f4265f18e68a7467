"""Queries over film quotes and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators import text
from tallyflow.plans.text_reports import run_stage_report
from tallyflow.session import new_work_path
from tallyflow.sources.tables import read_table, stream_table
from tallyflow.streaming.aggregates import WordCounts
from tallyflow.streaming.runner import AVAILABLE_NOW, await_queries


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_quotes", spread=True)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def text_stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each quote alongside its sentences, per-sentence word counts, occurrences and totals."""
    return run_stage_report(
        _read_quotes(spark, data_dir), "quote_id", new_work_path(spark, "text")
    )


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each quote into numbered sentences."""
    return text.split_sentences(_read_quotes(spark, data_dir), "quote_id")


def sentence_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each sentence of each quote into lowercase words with their positions."""
    return text.tokenize_sentences(_read_quotes(spark, data_dir), "quote_id")


def sentence_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences per sentence of each document."""
    return text.sentence_word_counts(_read_documents(spark, data_dir), "doc_id")


def text_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and first position of each word in each quote."""
    return text.text_word_counts(_read_quotes(spark, data_dir), "quote_id")


def top_words_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words per language across all documents."""
    top_words_df = text.top_words(_read_documents(spark, data_dir), ["lang"])
    return top_words_df.withColumnRenamed("texts", "doc_count")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words with a frequency of at least 0.1% across all quotes, without a full word count."""
    return text.find_frequent_words(_read_quotes(spark, data_dir))


def live_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running word counts over the stream of quotes."""
    word_counts = WordCounts(spark, new_work_path(spark, "word-counts"))
    await_queries(
        word_counts.start(
            stream_table(spark, data_dir, "film_quotes", spread=True), AVAILABLE_NOW
        )
    )
    return word_counts.read().withColumnRenamed("texts", "quotes")
