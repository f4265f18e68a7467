"""Queries over the movie catalogue and its ratings, tags and links."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators import ratings
from tallyflow.operators.rating_model import RatingModel, compute_adjusted_ratings
from tallyflow.operators.recommendations import recommend
from tallyflow.plans.backtests import backtest_ratings
from tallyflow.session import new_work_path
from tallyflow.sources.tables import read_table, stream_table
from tallyflow.streaming.aggregates import MovieMeans
from tallyflow.streaming.runner import AVAILABLE_NOW, await_queries

HELD_OUT_FROM = int(datetime(2023, 1, 1, tzinfo=UTC).timestamp())

_ALL_FOUR = ("movie_ratings", "movies", "movie_tags", "movie_links")


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def _load_rating_totals(
    spark: SparkSession, data_dir: str, by_year: bool = False
) -> DataFrame:
    tables = _tables(spark, data_dir, "movie_ratings", "movies", "movie_tags")
    return ratings.compute_rating_totals(*tables, by_year=by_year)


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings with movies, tags and links into a wide table with human-readable timestamps."""
    return ratings.enrich_ratings(*_tables(spark, data_dir, *_ALL_FOUR))


def ratings_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the enrichment joins drop, duplicate or leave unmatched."""
    return ratings.audit_joins(*_tables(spark, data_dir, *_ALL_FOUR))


def unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct rated movies and the distinct users who rated them."""
    return ratings.unique_counts(*_tables(spark, data_dir, "movie_ratings", "movies"))


def approx_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of raters and rated movies per genre, by year and overall."""
    return ratings.approx_unique_counts(
        *_tables(spark, data_dir, "movie_ratings", "movies")
    )


def movie_avg_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag-weighted and unweighted mean rating of each rated movie."""
    return ratings.movie_means(_load_rating_totals(spark, data_dir))


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by mean rating."""
    return ratings.top_movies(_load_rating_totals(spark, data_dir))


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by mean rating in each genre."""
    return ratings.top_movies_per_genre(_load_rating_totals(spark, data_dir))


def genre_avg_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres ranked by mean rating."""
    return ratings.rank_genres(_load_rating_totals(spark, data_dir))


def yearly_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's yearly mean rating over the eleven years up to its latest rating."""
    return ratings.compute_title_trends(
        _load_rating_totals(spark, data_dir, by_year=True)
    )


def genre_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's yearly mean rating over the eleven years up to its latest rating."""
    return ratings.compute_genre_trends(
        _load_rating_totals(spark, data_dir, by_year=True)
    )


def genre_tag_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent words in each genre's tags."""
    return ratings.top_tag_words_per_genre(
        *_tables(spark, data_dir, "movie_tags", "movies")
    )


def live_movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's running mean rating over the ratings stream."""
    means_view = MovieMeans(spark, new_work_path(spark, "movie-means"))
    movies_df, tags_df = _tables(spark, data_dir, "movies", "movie_tags")
    ratings_stream = stream_table(spark, data_dir, "movie_ratings")
    await_queries(means_view.start(ratings_stream, movies_df, tags_df, AVAILABLE_NOW))
    return means_view.read().drop("weighted_sum")


def adjusted_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie scores adjusted for user bias and low rating counts."""
    return compute_adjusted_ratings(
        *_tables(spark, data_dir, "movie_ratings", "movies")
    )


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings from 2023 onwards with predictions from a model trained on earlier years."""
    ratings_df = read_table(spark, data_dir, "movie_ratings")
    return backtest_ratings(
        ratings_df, HELD_OUT_FROM, new_work_path(spark, "backtest")
    )["predictions"]


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user ten catalogue movies they have not rated."""
    ratings_df, movies_df = _tables(spark, data_dir, "movie_ratings", "movies")
    return recommend(RatingModel.fit(ratings_df), ratings_df, movies_df)
