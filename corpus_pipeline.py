"""Pipeline that turns a raw corpus into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT [--tokens]

``DATA_DIR`` contains the ``documents`` and ``labels`` tables. Each stage is written to the shared
work directory and read back by the next, so losing an executor recomputes at most part of one
stage. The output is the packing plan (the position of each text chunk) or, with ``--tokens``, the
token ID sequences themselves.

Every stage except the last preserves its input columns, regardless of their names. Null text is
treated as empty, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyflow.llm.documents import read_documents, read_labels
from tallyflow.llm.exact_dedup import drop_duplicates
from tallyflow.llm.jaccard import drop_near_duplicates
from tallyflow.llm.mixing import mix_documents, tempered_mixture
from tallyflow.llm.queries import packed_tokens, packing_plan
from tallyflow.llm.toxicity import drop_toxic, fit_toxicity_model
from tallyflow.session import build_session, new_work_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Texts that contain no letters are kept.
    """
    model = fit_toxicity_model(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the smallest ID (nulls last)."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, preferring the smallest ID (nulls last).

    Clusters are the connected components of pairs with a Jaccard similarity of at least 0.8.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources to the square root of their relative size and interleave evenly.

    Rows with a null source are treated as one source. Duplicate rows each get their own position.
    """
    return mix_documents(docs, tempered_mixture(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. Empty text takes a single end-of-text token."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packing plan for the remaining text."""
    return _run_stages(STAGES, spark, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequences planned by :func:`run`, one per row, with their token IDs."""
    return packed_tokens(_run_stages(STAGES[:-1], spark, sf_dir))


def _run_stages(stages: list[tuple], spark: SparkSession, sf_dir: str) -> DataFrame:
    work_dir = new_work_path(spark, "corpus")
    docs = read_documents(spark, sf_dir, spread=True)
    for name, stage in stages:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument(
        "--tokens", action="store_true", help="write the sequences of token ids"
    )
    arguments = parser.parse_args()
    job = training_sequences if arguments.tokens else run
    job(build_session(), arguments.data_dir).write.parquet(arguments.output)
