import functools
import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tallyflow.llm import mixing
from tallyflow.llm.mixing import (
    Mixture,
    mix_documents,
    pfair_period,
    schedule_mixture,
    tempered_mixture,
)
from tests.llm.corpus import EDGE_CASE_RECORDS, documents, extract_corpus_records
from tests.support import in_order, get_physical_plan, rows, settings


def corpus(spark, source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return documents(
        spark, [(i, f"text {i}", "en", source) for i, source in enumerate(sources)]
    )


def compute_max_lag(source_order, weights):
    counts = Counter()
    total_weight = sum(weights.values())
    lags = []
    for num_slots, source in enumerate(source_order, 1):
        counts[source] += 1
        lags += (
            abs(Fraction(weight * num_slots, total_weight) - counts[s])
            for s, weight in weights.items()
        )
    return max(lags)


@given(st.lists(st.integers(1, 40), min_size=1, max_size=7))
def test_pfair_schedules_blocks_within_windows_with_lag_below_one(weights):
    schedule = pfair_period(weights)
    period = sum(weights)
    for entry in schedule:
        share = Fraction(weights[entry.stream], period)
        assert entry.release == math.floor(entry.turn / share) <= entry.slot
        assert entry.slot < entry.deadline == math.ceil((entry.turn + 1) / share)
    assert (
        compute_max_lag([entry.stream for entry in schedule], dict(enumerate(weights)))
        < 1
    )


def test_mixture_follows_weights_until_a_source_is_exhausted(spark):
    docs = corpus(spark, {"web": 300, "books": 31, None: 50, "spam": 9})
    weights = {"web": 7, "books": 3, None: 1}
    mixture = Mixture({"absent": 5, **weights, "spam": 0})
    scheduled = schedule_mixture(docs, mixture).collect()
    selected = sorted(
        (row for row in scheduled if row.in_mix), key=lambda row: row.slot
    )
    assert len(scheduled) == 390 and [row.slot for row in selected] == list(
        range(len(selected))
    )
    assert compute_max_lag([row.source for row in selected], weights) < 1
    assert sum(row.source == "books" for row in selected) == 31
    assert len(selected) not in {row.slot for row in scheduled}
    assert all(row.release <= row.slot < row.deadline for row in selected)
    assert {row[2:] for row in scheduled if row.source == "spam"} == {
        (0, *[None] * 4, False)
    }
    with settings(spark, {"spark.sql.shuffle.partitions": 23}):
        mixed_records = extract_corpus_records(
            mix_documents(docs.repartition(5), mixture)
        )
    assert [doc_id for doc_id, *_ in mixed_records] == [row.doc_id for row in selected]


def test_supports_weighting_by_token_count(spark):
    tokens = when(col("source") == "long", 20).when(col("doc_id") > 0, 5)
    docs = corpus(spark, {"short": 201, "long": 100}).withColumn("tokens", tokens)
    mixture = Mixture({"short": 1, "long": 1}, block_size=20, size_column="tokens")
    totals_df = mix_documents(docs, mixture).groupBy("source").sum("tokens")
    assert rows(totals_df) == [("long", 1000), ("short", 1000)]


def test_tempering_downsamples_only_large_sources_and_tolerates_single_row_source(
    spark, monkeypatch
):
    docs = corpus(spark, {"hot": 400, "a": 39, "b": 30, "c": 30, None: 1})
    assert tempered_mixture(docs).weights == {
        None: 1,
        "a": 39,
        "b": 30,
        "c": 30,
        "hot": 200,
    }
    monkeypatch.setattr(mixing, "MAX_PERIOD", mixing.MAX_SOURCES + 100)
    source_counts = Counter(
        source
        for *_, source in extract_corpus_records(
            mix_documents(docs, tempered_mixture(docs))
        )
    )
    assert source_counts == {None: 1, "a": 39, "b": 30, "c": 30, "hot": 200}


def test_small_sources_are_not_downsampled_in_large_corpus(spark):
    sizes = {"a": 20_011, "b": 10_007, "c": 301, "d": 5, "hot": 150_001}
    source_dfs = (
        spark.range(n).withColumn("source", lit(source)) for source, n in sizes.items()
    )
    docs = functools.reduce(lambda a, b: a.union(b), source_dfs)
    docs = docs.selectExpr("id AS doc_id", "string(id) AS text", "source")
    expected_counts = sizes | {
        "hot": round(math.sqrt(sizes["hot"] * sum(sizes.values()) / len(sizes)))
    }
    source_order = [
        row.source for row in mix_documents(docs, tempered_mixture(docs)).collect()
    ]
    assert Counter(source_order) == expected_counts
    sources = list(expected_counts)
    assert source_order == [
        sources[entry.stream] for entry in pfair_period(list(expected_counts.values()))
    ]


@given(
    st.lists(st.integers(1, 4) | st.integers(1, 90), min_size=1, max_size=9),
    st.integers(1, 60),
)
def test_concatenated_span_schedules_match_full_period(weights, width):
    slots = range(sum(weights))
    spans = [slots[start : start + width] for start in slots[::width]]
    backlogs = mixing._backlog_per_span(
        weights, spans, (mixing._min_queue_lengths(weights, s) for s in spans)
    )
    schedules = (
        mixing._schedule_span(weights, span, backlog)
        for span, backlog in zip(spans, backlogs)
    )
    assert [entry for schedule in schedules for entry in schedule] == pfair_period(
        weights
    )


def test_schedule_is_unchanged_when_period_exceeds_max_period(
    spark, tiny_slices, monkeypatch
):
    docs = corpus(spark, {"web": 900, "books": 310, None: 2, "spam": 9})
    mixture = Mixture({"absent": 5, "web": 601, "books": 211, None: 1}, slots=1000)
    expected = rows(schedule_mixture(docs, mixture))
    monkeypatch.setattr(mixing, "MAX_PERIOD", 10)
    assert rows(schedule_mixture(docs, mixture)) == expected


def test_texts_are_shuffled_only_for_ranking_and_sorting(spark, capsys, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PERIOD", 10)
    docs = corpus(spark, {"web": 90, "books": 31})
    plan = get_physical_plan(mix_documents(docs, tempered_mixture(docs)), capsys)
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", plan)) == 2


@pytest.mark.parametrize("block_size", [1, 7])
def test_token_weighted_schedule_is_unchanged_when_period_exceeds_max_period(
    spark, monkeypatch, block_size
):
    docs = corpus(spark, {"web": 900, "books": 310, None: 2, "spam": 9})
    docs = docs.withColumn("tokens", col("doc_id") % 4)
    mixture = Mixture({"web": 61, "books": 2, None: 1}, 200, block_size, "tokens")
    expected = rows(schedule_mixture(docs, mixture))
    monkeypatch.setattr(mixing, "MAX_PERIOD", 10)
    assert rows(schedule_mixture(docs, mixture)) == expected


@pytest.mark.parametrize("records", [EDGE_CASE_RECORDS, []], ids=["odd", "none"])
def test_assigns_unique_slot_to_every_row(spark, records):
    docs = documents(spark, records)
    mixture = tempered_mixture(docs, exponent=1)
    assert rows(schedule_mixture(docs, mixture), "slot") == [
        (slot,) for slot in range(len(records))
    ]
    assert in_order(extract_corpus_records(mix_documents(docs, mixture))) == in_order(
        records
    )


def test_ranking_duplicate_rows_avoids_partition_skew(spark, tiny_slices):
    docs = documents(
        spark, [(None, "again", "en", "web")] * 900 + [f"t{i}" for i in range(300)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        scheduled_df = schedule_mixture(docs, Mixture({"web": 1})).select(
            "slot", spark_partition_id()
        )
        slots, partition_ids = zip(*scheduled_df.collect())
    assert sorted(slots) == list(range(1200))
    assert max(Counter(partition_ids).values()) < 450


@pytest.mark.parametrize("weight", [-1, 0.5, 10**9])
def test_rejects_invalid_weights(weight):
    with pytest.raises(ValueError, match="weights must"):
        Mixture({"web": weight})
