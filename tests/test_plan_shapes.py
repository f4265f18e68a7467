"""Check physical plan properties that matter at scale but do not affect query results."""

import re

import pytest

from tallyflow.operators.text import (
    sentence_word_counts,
    stage_report,
    text_word_counts,
)
from tallyflow.queries import ingest, noise, ratings, text, traffic
from tallyflow.session import MIN_SLICE_ROWS
from tallyflow.sources.tables import read_table
from tests.support import get_physical_plan, settings


def nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "operator", [sentence_word_counts, stage_report, text_word_counts]
)
def test_per_document_operators_do_not_shuffle(spark, data_dir, capsys, operator):
    plan = get_physical_plan(
        operator(read_table(spark, data_dir, "documents"), "doc_id"), capsys
    )
    assert nodes(plan, "Exchange") == 0


@pytest.mark.parametrize(
    "query",
    [
        ratings.enrich_ratings,
        ratings.genre_yearly_trends,
        text.top_words_per_language,
        noise.label_runs,
        noise.breach_summary_pooled,
        traffic.align_sensors_nearest,
        traffic.rolling_mean,
        traffic.sensor_stats,
    ],
)
def test_no_python_udfs_or_cross_joins(spark, data_dir, capsys, tiny_slices, query):
    plan = get_physical_plan(query(spark, data_dir), capsys)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("query", [ingest.normalize_long, ingest.normalize_wide])
def test_each_payload_is_parsed_once(spark, data_dir, capsys, query):
    assert get_physical_plan(query(spark, data_dir), capsys).count("from_json(") == 1


def test_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    plan = get_physical_plan(traffic.intensity_shares(spark, data_dir), capsys)
    assert "EqualTo(sensor_type,SOUND), GreaterThanOrEqual(value,50.0)" in plan
    assert (
        "ReadSchema: struct<device_id:string,sensor_type:string,value:double>" in plan
    )
    assert "LessThanOrEqual(read_at" in get_physical_plan(
        noise.noise_history_report(spark, data_dir), capsys
    )


def test_breach_summary_scans_sliced_series_once(spark, data_dir, capsys, tiny_slices):
    plan = get_physical_plan(noise.breach_summary_pooled(spark, data_dir), capsys)
    assert nodes(plan, "Scan") == 1
    assert "hashpartitioning(_slice" in plan


@pytest.mark.parametrize(
    "query", [noise.label_runs, noise.breach_episodes, traffic.rolling_mean]
)
def test_second_scan_of_sliced_series_reads_only_sliced_keys(
    spark, data_dir, capsys, query
):
    with settings(spark, {MIN_SLICE_ROWS.key: 64}):
        plan = get_physical_plan(query(spark, data_dir), capsys)
    assert nodes(plan, "Scan parquet") == nodes(plan, "Scan") == 2
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(device_id", plan)


def test_last_n_applies_partial_limit_before_shuffle(spark, data_dir, capsys):
    assert "60, Partial" in get_physical_plan(
        traffic.last_n_per_sensor(spark, data_dir), capsys
    )


def test_correlation_uses_no_join(spark, data_dir, capsys):
    assert "Join" not in get_physical_plan(
        traffic.sensor_correlation(spark, data_dir), capsys
    )


def test_fit_iterations_share_one_shuffle(spark, data_dir, capsys):
    assert (
        nodes(
            get_physical_plan(traffic.fitted_noise_floor(spark, data_dir), capsys),
            "Exchange",
        )
        == 1
    )
