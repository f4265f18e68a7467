"""Queries that run the corpus operators with production settings on the full ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tallyflow.llm.documents import cv_fold, read_documents, read_labels, text_or_empty
from tallyflow.llm.exact_dedup import find_duplicate_groups
from tallyflow.llm.jaccard import near_duplicate_classes
from tallyflow.llm.language import fit_language_model, identify_languages
from tallyflow.llm.mixing import schedule_mixture, tempered_mixture
from tallyflow.llm.packing import assemble_sequences, pack_best_fit, split_into_pieces
from tallyflow.llm.quality import evaluate_quality
from tallyflow.llm.secret_scan import SECRET_KINDS, scan_secrets
from tallyflow.llm.sharding import ShardedCorpus, document_size, reshard
from tallyflow.llm.token_counts import count_tokens
from tallyflow.llm.tokenizing import resolve_tokenizer_path
from tallyflow.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyflow.session import new_work_path

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SHARDS = 16


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` fold (25%)."""
    held_out = cv_fold(4) == 2
    model = fit_language_model(read_documents(spark, sf_dir).filter(~held_out))
    predictions = identify_languages(read_documents(spark, sf_dir, spread=True), model)
    return predictions.select(
        "doc_id", _null_as_false(held_out).alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in sequences of ``CONTEXT_TOKENS`` tokens."""
    return packing_plan(read_documents(spark, sf_dir, spread=True))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the packed pieces of ``docs``, with their token ids replaced by a checksum."""
    pieces = split_into_pieces(docs, resolve_tokenizer_path(TOKENIZER), CONTEXT_TOKENS)
    return pack_best_fit(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def packed_tokens(docs: DataFrame) -> DataFrame:
    """Return the sequences of :func:`packing_plan` in the format of :func:`assemble_sequences`."""
    pieces = split_into_pieces(docs, resolve_tokenizer_path(TOKENIZER), CONTEXT_TOKENS)
    return assemble_sequences(pack_best_fit(pieces, CONTEXT_TOKENS))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash of the base kinds.

    Spans of a base kind cover the full match, so ``assign`` includes the key.
    """
    base_kinds = ("assign", "access", "hex")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def to_sortable_label(span: Column) -> Column:
        start = coalesce(span["match_start"], span["start"])
        label = concat_ws(":", span["kind"], start, span["end"]).alias("label")
        return struct(
            start, array_position(lit(list(SECRET_KINDS)), span["kind"]), label
        )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_label))["label"], ",")

    return scan_secrets(read_documents(spark, sf_dir, spread=True)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's slot in a mixture that scales large sources by square root of size."""
    docs = read_documents(spark, sf_dir)
    return schedule_mixture(docs, tempered_mixture(docs))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as the one to keep."""
    docs = read_documents(spark, sf_dir)
    return find_duplicate_groups(
        docs, keep="largest", text_sha256=sha2(text_or_empty(), 256)
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's links and class at Jaccard similarity 0.8 over five-word shingles."""
    return near_duplicate_classes(read_documents(spark, sf_dir, spread=True))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        read_documents(spark, sf_dir, spread=True), resolve_tokenizer_path(TOKENIZER)
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def reshard_evenly(corpus: ShardedCorpus) -> DataFrame:
    """Reshard into ``SHARDS`` shards of equal byte size and return each document's location."""
    resharded = reshard(corpus, [1] * SHARDS, new_work_path(corpus.spark, "shards"))
    return resharded.read().select(
        "doc_id",
        document_size(),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels (20%)."""
    held_out = cv_fold(5) == 0
    labels = read_labels(spark, sf_dir).filter(~held_out)
    model = fit_toxicity_model(read_documents(spark, sf_dir), labels)
    scores = score_toxicity(read_documents(spark, sf_dir, spread=True), model)
    return scores.select(
        "doc_id", _null_as_false(held_out).alias("held_out"), "score", "predicted"
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes its language and source's thresholds."""
    return evaluate_quality(read_documents(spark, sf_dir, spread=True))


def _null_as_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))
