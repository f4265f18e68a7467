"""Join movie ratings to the catalogue and compute the rating reports.

In the wide table, a rating appears once per tag that its user applied to the movie, so averages
are weighted by the tag count (1 if untagged). The reports produce the same results without building
the wide table: tags are pre-aggregated, and the catalogue is joined only to per-movie totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    split,
    try_divide,
    when,
)

from tallyflow.functions.numbers import sum_or_zero
from tallyflow.functions.times import format_epoch, epoch_year
from tallyflow.operators.ranking import top_k
from tallyflow.operators.series import SlicedSeries, row_number
from tallyflow.operators.skew import many_to_many_join, salted_join
from tallyflow.operators.text import word_counts
from tallyflow.session import materialize

USER_MOVIE_KEY = ("user_id", "movie_id")
# Minimum and maximum rating.
RATING_SCALE = (0.5, 5.0)
# A trend covers its latest year plus this many preceding years.
LOOKBACK_YEARS = 10


def split_genres() -> Column:
    """Split the pipe-delimited ``genres`` column, preserving empty and duplicate values."""
    return split("genres", r"\|")


def catalogue(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``external_id`` to each movie, or null if the movie has no link."""
    return movies.join(links, "movie_id", "left")


def enrich_ratings(
    ratings: DataFrame, movies: DataFrame, tags: DataFrame, links: DataFrame
) -> DataFrame:
    """Build the wide table: ratings of catalogue movies with links, tags and formatted UTC times."""
    enriched = salted_join(ratings, catalogue(movies, links), ["movie_id"])
    enriched = enriched.withColumn("rating_time", format_epoch(col("rating_epoch")))
    tags = tags.withColumn("tag_time", format_epoch(col("tag_epoch")))
    # The tag join fans out rows, so it runs last, after all other shuffles and formatting.
    wide = many_to_many_join(
        enriched, tags, USER_MOVIE_KEY, keep_unmatched=True, like=ratings
    )
    added_cols = (
        "title",
        "genres",
        "tag",
        "tag_epoch",
        "external_id",
        "rating_time",
        "tag_time",
    )
    return wide.select(*ratings.columns, *added_cols)


def compute_tag_weights(tags: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_id, tags)`` for user-movie pairs with more than one tag."""
    counts = tags.groupBy(*USER_MOVIE_KEY).agg(F.count("*").alias("tags"))
    return counts.filter(col("tags") > 1)


def aggregate_ratings(
    ratings: DataFrame,
    weights: DataFrame,
    keys: Sequence[str],
    unique_pairs: bool = False,
) -> DataFrame:
    """Count and sum ratings by ``keys``, unweighted and weighted by :func:`compute_tag_weights`."""
    rating = col("rating")
    weight = coalesce("tags", lit(1))
    # Only duplicate pairs can be hot keys, so skip skew detection when pairs are unique.
    skew_source = ratings.limit(0) if unique_pairs else ratings
    weighted = salted_join(ratings, weights, USER_MOVIE_KEY, "left", like=skew_source)
    return weighted.groupBy(*keys).agg(
        F.count(rating).alias("ratings"),
        F.sum(rating).alias("rating_sum"),
        sum_or_zero(when(rating.isNotNull(), weight)).alias("weight"),
        F.sum(rating * weight).alias("weighted_sum"),
    )


def compute_rating_totals(
    ratings: DataFrame,
    movies: DataFrame,
    tags: DataFrame,
    by_year: bool = False,
    unique_pairs: bool = False,
) -> DataFrame:
    """Compute additive totals for each rated catalogue movie, joined to the ``movies`` columns.

    ``by_year`` also groups by UTC ``rating_year``, which is null for ratings without a timestamp.
    Set ``unique_pairs`` if no user rates a movie twice, to skip hot key detection.
    """
    year_cols = (
        [epoch_year(col("rating_epoch")).alias("rating_year")] if by_year else []
    )
    keys = ["movie_id", "rating_year"] if by_year else ["movie_id"]
    projected = ratings.select(*USER_MOVIE_KEY, "rating", *year_cols)
    totals = aggregate_ratings(projected, compute_tag_weights(tags), keys, unique_pairs)
    return totals.join(movies, "movie_id")


def _weighted_mean() -> Column:
    return try_divide(F.sum("weighted_sum"), F.sum("weight")).alias("avg_rating")


def movie_means(totals: DataFrame) -> DataFrame:
    """Return the rating count, weighted mean and unweighted mean for each movie."""
    return totals.groupBy("movie_id", "title").agg(
        F.sum("ratings").alias("ratings"),
        _weighted_mean(),
        try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("plain_avg_rating"),
    )


def _rating_sort_order() -> list[Column]:
    return [desc_nulls_last("avg_rating"), asc("movie_id")]


def top_movies(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` movies by mean, with no minimum rating count. Ties go to the lower id."""
    ranked = top_k(movie_means(totals), [], _rating_sort_order(), k)
    return ranked.select("place", "movie_id", "title", "avg_rating")


def top_movies_per_genre(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` movies by mean per genre. A movie is ranked once per distinct genre."""
    movie_genres = (
        totals.groupBy("movie_id", "title", "genres")
        .agg(_weighted_mean())
        .filter(col("avg_rating").isNotNull())
        .withColumn("genre", explode(array_distinct(split_genres())))
    )
    ranked = top_k(movie_genres, ["genre"], _rating_sort_order(), k)
    return ranked.select("genre", "place", "movie_id", "title", "avg_rating")


def genre_means(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``(genre, *keys, weight, avg_rating)``. A rating has full weight in each genre."""
    exploded = totals.withColumn("genre", explode(split_genres()))
    return exploded.groupBy("genre", *keys).agg(
        F.sum("weight").alias("weight"), _weighted_mean()
    )


def rank_genres(totals: DataFrame) -> DataFrame:
    """Rank genres into ``place`` by descending mean, with nulls last and ties broken by name."""
    means = materialize(genre_means(totals))
    sortable = means.withColumns(
        {"_unrated": isnull("avg_rating"), "_loss": -means.avg_rating}
    )
    ranked = SlicedSeries.of(sortable, [], ["_unrated", "_loss", "genre"]).add(
        place=row_number()
    )
    return ranked.to_df().select(*means.columns, col("place").cast("int"))


def filter_trailing_years(
    yearly: DataFrame, key: str, years_back: int = LOOKBACK_YEARS
) -> DataFrame:
    """Filter yearly rows to each ``key``'s ``latest_year`` and the ``years_back`` preceding years."""
    latest_year = F.max("rating_year").over(Window.partitionBy(key))
    return yearly.withColumn("latest_year", latest_year).filter(
        col("rating_year") >= col("latest_year") - years_back
    )


def compute_title_trends(
    yearly_totals: DataFrame, years_back: int = LOOKBACK_YEARS
) -> DataFrame:
    """Compute yearly means over each title's trailing years, combining movies with the same title."""
    valid_totals = yearly_totals.dropna(subset=["title", "rating_year"])
    means = valid_totals.groupBy("title", "rating_year").agg(_weighted_mean())
    recent = filter_trailing_years(means, "title", years_back)
    return recent.select("title", "rating_year", "latest_year", "avg_rating")


def compute_genre_trends(
    yearly_totals: DataFrame, years_back: int = LOOKBACK_YEARS
) -> DataFrame:
    """Compute yearly means over each genre's trailing years, along with the previous year's mean."""
    valid_totals = yearly_totals.filter(
        col("rating_year").isNotNull() & (col("weight") > 0)
    )
    recent = filter_trailing_years(
        genre_means(valid_totals, ["rating_year"]), "genre", years_back
    )
    previous_year_window = (
        Window.partitionBy("genre").orderBy("rating_year").rangeBetween(-1, -1)
    )
    previous_avg = first("avg_rating").over(previous_year_window)
    return recent.withColumn("previous_avg_rating", previous_avg).drop("latest_year")


def unique_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count distinct rated catalogue movies and their users. Null user ids count as one user."""
    matched = salted_join(
        ratings.select(*USER_MOVIE_KEY),
        movies.select("movie_id"),
        ["movie_id"],
        "left_semi",
    )
    has_null_user = coalesce(F.max(isnull("user_id").cast("int")), lit(0))
    return matched.agg(
        count_distinct("movie_id").alias("unique_movies"),
        (count_distinct("user_id") + has_null_user).alias("unique_users"),
    )


def approx_unique_counts(
    ratings: DataFrame, movies: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate distinct users and movies per genre and year, plus a null-year rollup per genre.

    The rollup rows merge the yearly HyperLogLog sketches instead of rescanning the ratings.
    The standard error is about ``1.04 / sqrt(2 ** precision)``: 0.8 percent by default.
    """
    valid_ratings = ratings.select(
        *USER_MOVIE_KEY, epoch_year(col("rating_epoch")).alias("rating_year")
    ).dropna()
    genres = movies.select("movie_id", array_distinct(split_genres()).alias("genres"))
    yearly = (
        salted_join(valid_ratings, genres, ["movie_id"])
        .withColumn("genre", explode("genres"))
        .groupBy("genre", "rating_year")
        .agg(
            F.count("*").alias("ratings"),
            hll_sketch_agg("user_id", precision).alias("users"),
            hll_sketch_agg("movie_id", precision).alias("movies"),
        )
    )
    return yearly.groupingSets(
        [["genre", "rating_year"], ["genre"]], "genre", "rating_year"
    ).agg(
        F.sum("ratings").alias("ratings"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        hll_sketch_estimate(hll_union_agg("movies")).alias("approx_movies"),
    )


def top_tag_words_per_genre(
    tags: DataFrame, movies: DataFrame, k: int = 20
) -> DataFrame:
    """Return the ``k`` most frequent tag words per genre, with the movie count for each word."""
    per_movie = word_counts(
        tags.select("movie_id", col("tag").alias("text")), ["movie_id"]
    )
    per_genre = (
        per_movie.join(movies, "movie_id")
        .withColumn("genre", explode(array_distinct(split_genres())))
        .groupBy("genre", "word")
        .agg(F.sum("occurrences").alias("occurrences"), F.count("*").alias("movies"))
    )
    top_words = top_k(per_genre, ["genre"], [desc("occurrences"), "word"], k)
    return top_words.select("genre", "place", "word", "occurrences", "movies")


def audit_joins(
    ratings: DataFrame, movies: DataFrame, tags: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``(finding, row_count)`` for rows the wide table drops, fans out or leaves unmatched.

    The four tables are unioned and aggregated per user-movie pair, then per movie. This avoids
    joins, and partial aggregation reduces hot keys before each shuffle.
    """
    rating_count = col("rated")
    tag_count = col("tagged")
    per_pair = (
        ratings.select(*USER_MOVIE_KEY, "rating", lit(True).alias("is_rating"))
        .unionByName(
            tags.select(*USER_MOVIE_KEY, lit(True).alias("is_tag")),
            allowMissingColumns=True,
        )
        .groupBy(*USER_MOVIE_KEY)
        .agg(
            F.count("is_rating").alias("rated"),
            F.count("rating").alias("valued"),
            F.count("is_tag").alias("tagged"),
        )
    )
    can_match = col("user_id").isNotNull() & (rating_count > 0)
    per_movie = (
        per_pair.unionByName(movies.select("movie_id", lit(True).alias("listed")), True)
        .unionByName(links.select("movie_id", lit(True).alias("linked")), True)
        .groupBy("movie_id")
        .agg(
            (F.count("listed") > 0).alias("listed"),
            (F.count("linked") > 0).alias("linked"),
            sum_or_zero(rating_count).alias("rated"),
            F.sum(rating_count - col("valued")).alias("unvalued"),
            F.sum(tag_count).alias("tagged"),
            F.sum(when(can_match, rating_count - 1)).alias("repeated"),
            F.sum(when(can_match, tag_count)).alias("matched"),
            F.sum(
                when(can_match & (tag_count > 0), rating_count * (tag_count - 1))
            ).alias("added"),
        )
    )
    in_catalogue = col("listed")

    def sum_in_catalogue(count: Column) -> Column:
        return sum_or_zero(when(in_catalogue, count))

    findings = {
        "ratings_kept": sum_in_catalogue(rating_count),
        "ratings_dropped": sum_or_zero(when(~in_catalogue, rating_count)),
        "ratings_null_value": sum_in_catalogue(col("unvalued")),
        "ratings_repeated": sum_in_catalogue(col("repeated")),
        "rows_added_by_tags": sum_in_catalogue(col("added")),
        "tags_unmatched": sum_or_zero(tag_count) - sum_in_catalogue(col("matched")),
        "movies_unrated": count_if(in_catalogue & (rating_count == 0)),
        "ratings_without_link": sum_in_catalogue(when(~col("linked"), rating_count)),
    }
    totals = per_movie.agg(*(count.alias(name) for name, count in findings.items()))
    return totals.unpivot([], list(findings), "finding", "row_count")
