"""End-to-end film pipeline: merge a delivery into the four stored tables and write the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyflow.operators.deliveries import LAYOUTS, validate_lines
from tallyflow.operators.ratings import catalogue, movie_means, compute_rating_totals
from tallyflow.plans.deliveries import (
    insert_new_tags,
    get_movies_table,
    get_ratings_table,
    upsert_movies,
    upsert_ratings,
)
from tallyflow.plans.ratings_report import RatingsReports, write_reports
from tallyflow.session import run_concurrently
from tallyflow.sources.stores import ParquetStore
from tallyflow.sources.tables import SCHEMAS, read_table, write_table


class FilmTables:
    """The movies, ratings, tags and links tables in one folder, and their quarantine path."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.quarantine = f"{folder}/quarantine"
        self.movies = get_movies_table(spark, f"{folder}/movies")
        self.links = get_movies_table(spark, f"{folder}/links")
        self.ratings = get_ratings_table(spark, f"{folder}/ratings")
        self.tags = ParquetStore(f"{folder}/tags", SCHEMAS["movie_tags"])

    def load(self, data_dir: str) -> FilmTables:
        """Run the initial load from the Parquet tables in ``data_dir``."""
        spark = self.spark
        run_concurrently(
            spark,
            lambda: self.movies.replace(read_table(spark, data_dir, "movies")),
            lambda: self.links.replace(read_table(spark, data_dir, "movie_links")),
            lambda: self.ratings.replace(read_table(spark, data_dir, "movie_ratings")),
            lambda: self.tags.create(spark).append(
                read_table(spark, data_dir, "movie_tags"), 0
            ),
        )
        return self

    def overview(self, totals: DataFrame | None = None) -> DataFrame:
        """Return each catalogue movie with its link, rating count and tag-weighted mean rating.

        Pass the ``totals`` from the latest merge's reports to avoid rereading ratings and tags.
        """
        movies = self.movies.read()
        if totals is None:
            totals = compute_rating_totals(
                self.ratings.read(), movies, self.tags.read(self.spark)
            )
        means = movie_means(totals)
        catalogue_df = catalogue(movies, self.links.read()).drop("genres")
        overview_df = catalogue_df.join(
            means.select("movie_id", "ratings", "avg_rating"), "movie_id", "left"
        )
        return overview_df.fillna(0, ["ratings"])


def run_film_pipeline(
    lines: DataFrame, tables: FilmTables, report_folder: str, title: str
) -> RatingsReports:
    """Merge a delivery into all four tables, then rewrite and return the five reports by name.

    Each table is updated atomically and the merge is idempotent, so an interrupted run can be
    completed by rerunning it.
    """
    spark = tables.spark
    quarantine_path = tables.quarantine
    unknown_dataset_df = validate_lines(lines.filter(~col("dataset").isin(*LAYOUTS)))
    run_concurrently(
        spark,
        lambda: upsert_movies(tables.movies, lines, f"{quarantine_path}/movies"),
        lambda: upsert_movies(tables.links, lines, f"{quarantine_path}/links", "links"),
        lambda: upsert_ratings(
            tables.ratings, lines, f"{quarantine_path}/ratings", outcomes=False
        ),
        lambda: insert_new_tags(tables.tags, lines, f"{quarantine_path}/tags"),
        lambda: write_table(
            unknown_dataset_df.select(*lines.columns, "reason"),
            f"{quarantine_path}/unknown",
        ),
    )
    report_inputs = (
        tables.ratings.read(),
        tables.movies.read(),
        tables.tags.read(spark),
        tables.links.read(),
    )
    # The upsert has already deduplicated ratings by user and movie.
    return write_reports(*report_inputs, report_folder, title, unique_pairs=True)
