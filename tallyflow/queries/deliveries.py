"""Queries over a CSV delivery of the movie datasets. Upserts run against a copy of the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators.deliveries import infer_schemas
from tallyflow.plans.deliveries import (
    get_line_statuses,
    load_delivery,
    get_movies_table,
    get_ratings_table,
    upsert_movies,
    upsert_ratings,
)
from tallyflow.plans.film_system import FilmTables, run_film_pipeline
from tallyflow.session import new_work_path
from tallyflow.sources.tables import read_table

TREND_TITLE = "Lanterns of Quorvel (1996)"


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines")


def csv_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery and return each line with its parsed values or its quarantine reason."""
    return get_line_statuses(
        load_delivery(
            _read_csv_lines(spark, data_dir), new_work_path(spark, "delivery")
        )
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each delivered file."""
    return infer_schemas(_read_csv_lines(spark, data_dir))


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered ratings and return the latest rating per user and movie."""
    work_dir = new_work_path(spark, "ratings-upsert")
    table = get_ratings_table(spark, f"{work_dir}/ratings")
    table.replace(read_table(spark, data_dir, "movie_ratings"))
    return upsert_ratings(
        table, _read_csv_lines(spark, data_dir), f"{work_dir}/quarantine"
    )


def movies_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery's new and corrected movies and return the resulting catalogue."""
    work_dir = new_work_path(spark, "movies-upsert")
    table = get_movies_table(spark, f"{work_dir}/movies")
    table.replace(read_table(spark, data_dir, "movies"))
    return upsert_movies(
        table, _read_csv_lines(spark, data_dir), f"{work_dir}/quarantine"
    )


def ratings_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into all four tables and return each movie's link and rating statistics."""
    work_dir = new_work_path(spark, "film-system")
    tables = FilmTables(spark, f"{work_dir}/tables").load(data_dir)
    reports = run_film_pipeline(
        _read_csv_lines(spark, data_dir), tables, f"{work_dir}/reports", TREND_TITLE
    )
    return tables.overview(reports.totals)
