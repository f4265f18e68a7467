"""Test the built-in queries and the pipeline on the sample corpus and edge-case records."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

import corpus_pipeline
from tallyflow.llm import queries, queries_sql
from tallyflow.llm.documents import cv_fold, read_documents, read_labels
from tallyflow.llm.sharding import write_shards
from tallyflow.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_RECORDS,
    documents,
    extract_corpus_records,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows_equal, rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.quality_rules, queries_sql.BASE_QUALITY_COUNTS),
    ],
    ids=["exact_duplicates", "quality_rules"],
)
def test_query_matches_reference_sql(spark, data_dir, tmp_path, query, sql):
    sample = rows(read_documents(spark, data_dir), "doc_id", "text", "lang", "source")
    input_dir = write_corpus(tmp_path, EDGE_CASE_RECORDS + sample)
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{input_dir}/documents.parquet'")
        expected = conn.sql(sql)
        assert_rows_equal(
            rows(query(spark, input_dir), *expected.columns), expected.fetchall()
        )


def test_language_id_predicts_held_out_rows_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    docs = read_documents(spark, corpus_dir)
    mislabelled_df = docs.withColumn(
        "lang", when(cv_fold(4) == 2, "xx").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = (
        queries.language_id(spark, str(tmp_path)).join(docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert "xx" not in {row.lang_pred for row in predictions}
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        >= 0.98
    )


def test_toxicity_scores_predict_held_out_rows_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    labels_df = read_labels(spark, corpus_dir)
    flipped_label = when(cv_fold(5) == 0, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_documents(spark, corpus_dir).write.parquet(f"{tmp_path}/documents.parquet")
    scores_df = queries.toxicity_scores(spark, corpus_dir)
    assert_rows_equal(
        scores_df.collect(), queries.toxicity_scores(spark, str(tmp_path)).collect()
    )
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    toxic, predicted = np.array(rows(held_out_df, "toxic", "predicted")).T
    assert predicted[toxic == 1].mean() >= 0.8 and predicted[toxic == 0].mean() <= 0.03


def test_quality_rules_keep_high_quality_and_drop_low_quality_documents(
    spark, corpus_dir
):
    base_passed_df = queries.quality_rules(spark, corpus_dir).filter("NOT base_failed")
    labelled_df = base_passed_df.join(read_labels(spark, corpus_dir), "doc_id")
    quality, kept = np.array(rows(labelled_df, "quality", "kept")).T
    assert kept[quality == 1].mean() >= 0.99 and kept[quality == 0].mean() <= 0.1


def test_secret_spans_returns_spans_and_digest(spark, tmp_path):
    # The token is a fake test value.
    records = [
        (1, 'é token = "9f3b27c41d8e05a6b7c2d94e"', "en", "web"),
        (2, None, None, None),
    ]
    base_spans = "assign:2:35,hex:11:35"
    assert rows(queries.secret_spans(spark, write_corpus(tmp_path, records))) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},credential:11:35",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_assignment_spans_start_at_key_and_sort_by_key_offset(spark, tmp_path):
    # The secrets are fake test values. The hex span overlaps the first letter of the key name.
    text = f"{'0' * 23}apiKey: AKIA{'Z' * 16} secret=short db://token:{'x' * 8}@h"
    base_spans = "hex:0:24,assign:23:51,access:31:51,assign:70:84"
    result = queries.secret_spans(
        spark, write_corpus(tmp_path, [(1, text, "en", "web")])
    ).first()
    assert result[:5] == (1, 2, 1, 1, hashlib.sha256(base_spans.encode()).hexdigest())
    assert [
        span for span in result.spans.split(",") if "credential" not in span
    ] == base_spans.split(",")


def test_reshard_evenly_balances_shard_sizes(spark, corpus_dir, tmp_path):
    docs = read_documents(spark, corpus_dir)
    assignments = queries.reshard_evenly(write_shards(docs, 5, str(tmp_path))).collect()
    texts = {row.doc_id: row.text.encode() for row in docs.collect()}
    expected = [
        (i, len(text) + 1, zlib.crc32(text), "bytes") for i, text in texts.items()
    ]
    assert_rows_equal((row[:4] for row in assignments), expected)
    sizes = np.bincount(
        [row.shard for row in assignments], [row.size for row in assignments]
    )
    assert sizes == pytest.approx([sizes.mean()] * queries.SHARDS, rel=0.01)


def test_pipeline_removes_toxic_duplicate_and_overrepresented_documents(
    spark, tmp_path
):
    clean = [
        (i, generate_text(i, 120), "en", "web" if i < 80 else f"blog {i % 4}")
        for i in range(100)
    ]
    # The insult is synthetic test data.
    toxic = [
        (200 + i, f"{generate_text(-i - 1, 60)} numbskull", "en", "web")
        for i in range(20)
    ]
    duplicates = [(300 + i, clean[90 + i][1], "en", "mirror") for i in range(5)]
    near_duplicates = [
        (400 + i, f"{clean[85 + i][1]} more", "en", "mirror") for i in range(9)
    ]
    labels = [(record[0], int(record in toxic)) for record in clean + toxic[:15]]
    input_dir = write_corpus(
        tmp_path, clean + toxic + duplicates + near_duplicates, labels
    )

    packed_rows = corpus_pipeline.run(spark, input_dir).collect()
    retained_ids = {row.doc_id for row in packed_rows}
    assert (
        retained_ids >= set(range(80, 100))
        and max(retained_ids) < 100
        and len(retained_ids) == 40 + 20
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    for row in packed_rows:
        token_ids = [
            *tokenizer.encode(clean[row.doc_id][1], add_special_tokens=False).ids,
            0,
        ]
        assert (row.length, row.ids_crc32) == (
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        assert row.offset + row.length <= queries.CONTEXT_TOKENS


@pytest.mark.parametrize(
    "name, from_odd_rows",
    [
        ("toxicity", 15),
        ("exact_dedup", 10),
        ("near_dedup", 9),
        ("mixing", 12),
        ("packing", 15),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, tmp_path, name, from_odd_rows
):
    stage = dict(corpus_pipeline.STAGES)[name]
    input_dir = write_corpus(tmp_path, EDGE_CASE_RECORDS, [(4, 0), (1, 1)])
    for records, expected_count in ((EDGE_CASE_RECORDS, from_odd_rows), ([], 0)):
        result_df = stage(spark, documents(spark, records), input_dir)
        actual = (
            rows(result_df.filter("piece = 0"))
            if name == "packing"
            else extract_corpus_records(result_df)
        )
        assert len(actual) == expected_count
