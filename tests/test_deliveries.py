"""Tests for validating, loading and upserting CSV deliveries. All malformed lines are synthetic."""

import csv

import pytest
from pyspark.sql.functions import col

from tallyflow.functions.csv_fields import parse_csv_fields
from tallyflow.operators.deliveries import validate_lines, infer_schemas
from tallyflow.plans.deliveries import (
    load_delivery,
    get_movies_table,
    get_ratings_table,
    read_delivery,
    upsert_movies,
    upsert_ratings,
)
from tallyflow.plans.film_system import FilmTables, run_film_pipeline
from tallyflow.queries.deliveries import ratings_end_to_end
from tallyflow.sources.files import HadoopPath
from tallyflow.sources.tables import read_table
from tests.awkward_data import write_tables
from tests.support import column, rows, measure_input_rows, settings, table


def delivery(spark, dataset, *lines, header="header"):
    records = [
        (f"{dataset}.csv", n, dataset, line)
        for n, line in enumerate([header, *lines], 1)
    ]
    return table(spark, "csv_lines", records)


def test_parse_csv_fields_matches_stdlib_reader(spark):
    valid_lines = [
        'a,"b,c", d ',
        '"""",""',
        ",,",
        '"a""b",\\',
        '"' + 'x""' * 50_000 + '"',
    ]
    malformed_lines = ['"a', 'a"b', '"a"b', ' "a"']
    lines_df = table(
        spark, "n int, line string", enumerate(valid_lines + malformed_lines)
    )
    fields = column(
        lines_df.withColumn("fields", parse_csv_fields(col("line"))), "fields", by="n"
    )
    assert fields == [[f or None for f in row] for row in csv.reader(valid_lines)] + [
        None
    ] * len(malformed_lines)


def test_validation_reports_first_matching_rejection_reason(spark):
    expected_reasons = {
        '"1","2","0.5",""': None,
        ",,,": None,
        "x,2,9": "bad_shape",
        "x,2,9,4": "bad_type",
        "1,2,NaN,4": "bad_type",
        "1, 2,3,4": "bad_type",
        "9223372036854775808,2,3,4": "bad_type",
        "1,2,5.01,4": "bad_range",
    }
    validated_df = validate_lines(delivery(spark, "ratings", "", *expected_reasons))
    assert column(validated_df, "reason", by="line_no") == list(
        expected_reasons.values()
    )


def test_single_nonconforming_value_widens_inferred_type(spark):
    lines_df = delivery(
        spark, "any", "007,1,1,", "a,b,c,d", '"-3",1e3,x,', "x,x", header="a,b,c,d"
    )
    assert rows(infer_schemas(lines_df), "column_name", "filled", "inferred_type") == [
        ("a", 2, "integer"),
        ("b", 2, "double"),
        ("c", 2, "string"),
        ("d", 0, "string"),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, tiny_slices):
    lines = ["userId,movieId,tag,timestamp", "", *(f"{i},1,x,1" for i in range(300))]
    (tmp_path / "tags-01.csv").write_text("\r\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        actual = rows(read_delivery(spark, str(tmp_path)))
    assert actual == [
        ("tags-01.csv", n, "tags", line) for n, line in enumerate(lines, 1)
    ]


def test_load_quarantines_invalid_lines_and_is_idempotent(spark, tmp_path):
    lines_df = delivery(spark, "links", "1,0000042", "oops").union(
        delivery(spark, "posters", "1")
    )
    for _ in range(2):
        tables = load_delivery(lines_df, str(tmp_path))
    assert rows(tables["links"]) == [("links.csv", 2, 1, "0000042")]
    assert rows(tables["ratings"]) == []
    assert rows(tables["quarantine"]) == [
        ("links.csv", 3, "links", "oops", "bad_shape"),
        ("posters.csv", 2, "posters", "1", "bad_shape"),
    ]


STORED_RATINGS = [(1, 1, 3.0, 10), (1, 2, 3.0, 10), (1, 3, 3.0, None), (1, 4, 7.0, 10)]
MERGED_RATINGS = [(1, 1, 3.5, 10), (1, 2, 3.0, 10), (1, 3, 1.0, -5), (1, 4, 2.0, 1)]


@pytest.fixture
def stored_ratings(spark, tmp_path):
    ratings_table = get_ratings_table(spark, str(tmp_path / "ratings"))
    ratings_table.replace(table(spark, "movie_ratings", STORED_RATINGS))
    return ratings_table


@pytest.fixture
def rating_lines(spark):
    return delivery(
        spark, "ratings", "1,1,3.5,10", "1,2,5,9", "1,3,1,-5", "1,4,2,1", ",5,2,1"
    )


def test_upsert_ratings_is_idempotent(spark, stored_ratings, rating_lines, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    merged_df = upsert_ratings(stored_ratings, rating_lines, quarantine_path)
    assert column(merged_df, "outcome", by="movie_id") == [
        "updated",
        "kept",
        "updated",
        "inserted",
    ]
    rejected_rows = rows(spark.read.parquet(quarantine_path), "line", "reason")
    assert rejected_rows == [(None, "bad_range"), (",5,2,1", "missing_field")]
    assert rows(stored_ratings.read()) == MERGED_RATINGS

    rerun_df = upsert_ratings(stored_ratings, rating_lines, quarantine_path)
    assert rows(rerun_df.select("outcome").distinct()) == [("kept",)]
    assert rows(stored_ratings.read()) == MERGED_RATINGS


def test_upsert_removes_duplicate_and_invalid_rows_from_reloaded_table(
    spark, stored_ratings, rating_lines, tmp_path
):
    dirty_records = [
        *STORED_RATINGS,
        (2, 1, 1.0, 1),
        (2, 1, 2.0, 2),
        (None, 1, 3.0, 1),
        (3, 1, 9.0, 1),
    ]
    stored_ratings.replace(table(spark, "movie_ratings", dirty_records))
    upsert_ratings(stored_ratings, rating_lines, str(tmp_path / "quarantine"))
    assert rows(stored_ratings.read()) == [*MERGED_RATINGS, (2, 1, 2.0, 2)]


def test_incremental_upsert_writes_only_changed_rows(
    spark, stored_ratings, rating_lines, tmp_path
):
    for lines_df in (
        rating_lines,
        delivery(spark, "ratings", "1,1,1,9", "1,2,1,11", "1,9,1,"),
    ):
        merged_df = upsert_ratings(
            stored_ratings, lines_df, str(tmp_path / "quarantine")
        )
    assert column(merged_df, "rating", by="movie_id") == [3.5, 1.0, 1.0, 2.0, 1.0]
    outcomes = column(merged_df, "outcome", by="movie_id")
    assert outcomes == ["kept", "updated", "kept", "kept", "inserted"]
    assert spark.read.parquet(str(max((tmp_path / "ratings").iterdir()))).count() == 2


def test_interrupted_upsert_leaves_table_unchanged(
    stored_ratings, rating_lines, tmp_path, monkeypatch
):
    def raise_interrupted(path, text):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "create_text", raise_interrupted)
        upsert_ratings(stored_ratings, rating_lines, str(tmp_path / "quarantine"))
    assert rows(stored_ratings.read()) == STORED_RATINGS
    upsert_ratings(stored_ratings, rating_lines, str(tmp_path / "quarantine"))
    assert rows(stored_ratings.read()) == MERGED_RATINGS


def test_upsert_movies_keeps_last_valid_line_even_with_nulls(spark, tmp_path):
    movies_table = get_movies_table(spark, str(tmp_path / "movies"))
    movies_table.replace(
        table(spark, "movies", [(1, "A", "War"), (2, None, None), (3, "C", None)])
    )
    lines_df = delivery(spark, "movies", "1,Z,Drama", "1,,", "2,,", "4,D,", "4,broken")
    for expected_outcomes in (["updated", "kept", "kept", "inserted"], ["kept"] * 4):
        merged_df = upsert_movies(movies_table, lines_df, str(tmp_path / "quarantine"))
        assert column(merged_df, "outcome", by="movie_id") == expected_outcomes
        assert column(movies_table.read(), "title", by="movie_id") == [
            None,
            None,
            "C",
            "D",
        ]


def test_film_pipeline_applies_full_delivery_idempotently(spark, tmp_path):
    initial_data = {
        "movies": [(1, "A", "War")],
        "movie_ratings": [(1, 1, 1.0, 0), (2, 1, 2.0, 0)],
        "movie_tags": [(1, 1, None, 5)] * 2,
        "movie_links": [(1, "0000001")],
    }
    tables = FilmTables(spark, str(tmp_path / "tables")).load(
        write_tables(tmp_path, initial_data)
    )
    lines_df = (
        delivery(spark, "movies", "2,B,")
        .union(delivery(spark, "links", "1,0000009", ",7"))
        .union(delivery(spark, "ratings", "1,1,4,1"))
        .union(delivery(spark, "tags", "1,1,,5", "1,1,new,5", "1,1,new,5"))
        .union(delivery(spark, "posters", "1"))
    )
    for _ in range(2):
        reports = run_film_pipeline(lines_df, tables, str(tmp_path / "reports"), "A")
        assert rows(tables.overview()) == [
            (1, "A", "0000009", 2, 3.5),
            (2, "B", None, 0, None),
        ]
        assert rows(reports["yearly_trend"]) == [(1970, 3.5)]
    assert rows(spark.read.parquet(f"{tables.quarantine}/unknown"), "dataset") == [
        ("posters",)
    ]


def test_overview_from_report_totals_handles_nulls_and_duplicates(spark, tmp_path):
    next_year_ts = 40_000_000
    valid_ratings = [
        (1, 1, 1.0, 0),
        (1, 1, 1.0, 0),
        (2, 1, 4.0, next_year_ts),
        (3, 1, 2.0, None),
    ]
    invalid_ratings = [(None, 1, 5.0, 0), (4, None, 5.0, 0), (4, 2, None, 0)]
    initial_data = {
        "movies": [(1, None, None), (2, "B", "War")],
        "movie_ratings": [*valid_ratings, *invalid_ratings, (4, 9, 3.0, 0)],
        "movie_tags": [(1, 1, None, None), (None, 1, "x", 0)] * 2,
    }
    tables = FilmTables(spark, str(tmp_path / "tables")).load(
        write_tables(tmp_path, initial_data)
    )
    lines_df = delivery(spark, "ratings", "", "3,1,2,", "3,1,2,", "5,1,,", "5,1,,")
    reports = run_film_pipeline(lines_df, tables, str(tmp_path / "reports"), "B")
    expected = [(1, None, None, 3, 2.0), (2, "B", None, 0, None)]
    assert rows(tables.overview(reports.totals)) == rows(tables.overview()) == expected
    rejected_rows = rows(spark.read.parquet(f"{tables.quarantine}/ratings"), "line")
    assert rejected_rows == [(None,)] * 3 + [("5,1,,",)] * 2


def test_film_pipeline_aggregates_ratings_once(spark, tmp_path):
    ratings = [(user_id, 1, 3.0, 0) for user_id in range(5000)]
    input_dir = write_tables(
        tmp_path, {"movies": [(1, "A", "War")], "movie_ratings": ratings}
    )
    rows_read = measure_input_rows(
        spark, lambda: ratings_end_to_end(spark, input_dir).collect()
    )
    # Ratings are scanned six times: to load, validate, merge, sample for hot keys, count and sum.
    assert rows_read < 6.5 * len(ratings)


def test_upsert_scans_input_lines_once(spark, tmp_path):
    lines = [("movies.csv", n, "movies", f"{n},A,War") for n in range(1, 1001)]
    lines_df = read_table(
        spark, write_tables(tmp_path, {"csv_lines": lines}), "csv_lines"
    )
    movies_table = get_movies_table(spark, str(tmp_path / "catalogue"))
    movies_table.replace(table(spark, "movies", [(2, "B", None)]))
    rows_read = measure_input_rows(
        spark,
        lambda: upsert_movies(movies_table, lines_df, str(tmp_path / "quarantine")),
    )
    assert rows_read < 1.5 * len(lines)
