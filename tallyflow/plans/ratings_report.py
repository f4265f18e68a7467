"""Ratings job that reads four CSV datasets and writes five CSV reports."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit

from tallyflow.operators.ratings import (
    catalogue,
    genre_means,
    movie_means,
    compute_rating_totals,
    compute_title_trends,
    top_movies,
    unique_counts,
)
from tallyflow.session import cached, materialize, run_concurrently
from tallyflow.sources.csv_files import read_csv, write_csv
from tallyflow.sources.tables import SCHEMAS, write_table


class RatingsReports(dict[str, DataFrame]):
    """The five reports by name, and the materialized ``totals`` their means are derived from."""

    def __init__(self, reports: Mapping[str, DataFrame], totals: DataFrame) -> None:
        super().__init__(reports)
        self.totals = totals


def run_ratings_report(
    spark: SparkSession, input_folder: str, output_folder: str, title: str
) -> dict[str, DataFrame]:
    """Write the reports, overwriting existing output, and return them by name.

    ``input_folder`` contains ``movies.csv``, ``ratings.csv``, ``tags.csv`` and ``links.csv``, each
    a file or a folder of files with a header. ``title`` selects the film for the yearly trend.
    """
    movies, ratings, tags, links = run_concurrently(
        spark,
        lambda: read_csv(spark, f"{input_folder}/movies.csv", SCHEMAS["movies"]),
        lambda: read_film_csv(spark, f"{input_folder}/ratings.csv", "ratings"),
        lambda: read_film_csv(spark, f"{input_folder}/tags.csv", "tags"),
        # External ID column names vary between link files, and no report uses those columns.
        lambda: read_csv(spark, f"{input_folder}/links.csv", "movie_id long"),
    )
    # Two reports read the ratings and movies, so cache them to parse the CSV only once.
    with cached(ratings), cached(movies):
        return write_reports(ratings, movies, tags, links, output_folder, title)


def read_film_csv(
    spark: SparkSession, path: str, dataset: str, header_column: str | None = None
) -> DataFrame:
    """Read ``ratings`` or ``tags`` from a CSV file or folder.

    ``timestamp`` is accepted as an alias for the epoch column.
    """
    column_aliases = dict.fromkeys(("rating_epoch", "tag_epoch"), "timestamp")
    return read_csv(
        spark, path, SCHEMAS[f"movie_{dataset}"], column_aliases, header_column
    )


def load_film_csv(
    spark: SparkSession, paths: Mapping[str, str], output_folder: str
) -> dict[str, DataFrame]:
    """Load the ``ratings`` and ``tags`` CSV files into typed tables and return them by name.

    Each row includes the ``header`` of its source file.
    """

    def load_dataset(dataset: str) -> DataFrame:
        df = read_film_csv(spark, paths[dataset], dataset, "header")
        return write_table(df, f"{output_folder}/{dataset}")

    return dict(
        zip(
            paths,
            run_concurrently(
                spark, *(functools.partial(load_dataset, name) for name in paths)
            ),
        )
    )


def write_reports(
    ratings: DataFrame,
    movies: DataFrame,
    tags: DataFrame,
    links: DataFrame,
    output_folder: str,
    title: str,
    unique_pairs: bool = False,
) -> RatingsReports:
    """Write the five reports from the four input tables and return them by name.

    Set ``unique_pairs`` if ratings are unique per user and movie, to save a pass over them.
    """
    spark = ratings.sparkSession
    catalogue_df = catalogue(movies, links)

    def write_report(name: str, report: DataFrame, single_file: bool) -> DataFrame:
        renamed_df = report.withColumnsRenamed(
            {"movie_id": "movieId", "rating_year": "year"}
        )
        return write_csv(renamed_df, f"{output_folder}/{name}.csv", single_file)

    # Materialize the totals once, since all four mean-rating reports use them.
    counts, totals = run_concurrently(
        spark,
        lambda: write_report(
            "unique_counts", unique_counts(ratings, movies), single_file=True
        ),
        lambda: materialize(
            compute_rating_totals(
                ratings, catalogue_df, tags, by_year=True, unique_pairs=unique_pairs
            )
        ),
    )
    movie_cols = ("movie_id", "title", "avg_rating")
    trend = compute_title_trends(totals.filter(col("title") == title))
    genres = genre_means(totals).orderBy(desc_nulls_last("avg_rating"), "genre")
    report_specs = {
        "movie_means": (movie_means(totals).select(*movie_cols), False),
        "top_movies": (top_movies(totals).orderBy("place").select(*movie_cols), True),
        "yearly_trend": (
            trend.orderBy("rating_year").select("rating_year", "avg_rating"),
            True,
        ),
        "genre_means": (genres.select("genre", "avg_rating"), False),
    }
    write_tasks = (
        functools.partial(write_report, name, *spec)
        for name, spec in report_specs.items()
    )
    written_reports = dict(zip(report_specs, run_concurrently(spark, *write_tasks)))
    return RatingsReports({"unique_counts": counts, **written_reports}, totals)


def combine_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the five reports into one long-format table of ``(report, movie_id, label, value)``."""
    counts = reports["unique_counts"]
    tables = {
        **reports,
        "unique_counts": counts.unpivot([], counts.columns, "label", "value"),
    }

    def normalize_report(name: str) -> DataFrame:
        *id_cols, label_col, value_col = tables[name].columns
        return tables[name].select(
            lit(name).alias("report"),
            (col(*id_cols) if id_cols else lit(None)).cast("long").alias("movie_id"),
            col(label_col).cast("string").alias("label"),
            col(value_col).cast("double").alias("value"),
        )

    return functools.reduce(DataFrame.union, map(normalize_report, tables))
