"""Exact top-k recommendations from a rating model, without scoring every user-movie pair.

Movies are ranked by the score ``dot((1, user factors), (movie bias, movie factors))``, stored as
``appeal``. The score is bounded by the product of the two L2 norms, so the catalogue is sorted once
by descending norm (Teflioudi, Gemulla and Mykytiuk, 2015) and split into pages. The first page
gives each user a threshold: their k-th best score. Later pages are scanned only while a movie's
norm is large enough to beat it. Most movies have few ratings, hence small norms, and are pruned.

Each page is cogrouped with its users in tiles of bounded size. A tile emits at most k movies per
user, so the full set of scored pairs is never shuffled or stored.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    sequence,
    size,
    sqrt,
    when,
)

from tallyflow.operators.ranking import top_k
from tallyflow.operators.rating_model import RatingModel, get_factor_columns
from tallyflow.operators.ratings import USER_MOVIE_KEY
from tallyflow.operators.series import SlicedSeries, row_number
from tallyflow.operators.skew import salted_join
from tallyflow.session import add_package_to_worker_path, materialize_and_clean_shuffle
from tallyflow.sources.tables import create_literal_df

# Page, tile and score batch sizes affect performance only, not results.
_PAGE_MOVIES = 100_000
# A tile's load is the number of movies its users have rated, plus a fixed overhead per user.
_TILE_LOAD, _READER_LOAD = 4_000_000, 50
_SCORES_AT_ONCE = 32_768
# Relative tolerance on bounds, so that floating-point error never prunes a valid candidate.
_MARGIN = 1e-9
# Log-scale histogram of norms: bucket count, ratio between bucket boundaries, and base norm.
_SHELLS, _SHELL_RATIO, _SHORTEST = 256, 1.03, 0.01


def recommend(
    model: RatingModel, ratings: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` unrated catalogue movies by predicted rating for each user in ``ratings``.

    ``place`` 1 is the best. A user with fewer than ``k`` unrated movies gets all of them.
    """
    user_factors = get_factor_columns("user", model.rank)
    rated = ratings.select(*USER_MOVIE_KEY).filter(isnotnull("user_id"))
    users = (
        rated.select("user_id")
        .distinct()
        .join(model.users.hint("merge"), "user_id", "left")
    )
    users = materialize_and_clean_shuffle(
        users.select("user_id", *user_factors).fillna(0.0)
    )
    catalogue = _rank_movies_by_norm(model, movies).withColumn(
        "page", _page_index(col("rank"))
    )
    seen = salted_join(
        rated, catalogue.select("movie_id", "page", "rank"), ["movie_id"]
    )

    def score_pages(user_pages: DataFrame) -> DataFrame:
        join_keys = ["user_id", "page"]
        joined = user_pages.join(seen.hint("merge"), join_keys, "left")
        user_pages = joined.groupBy(*user_pages.columns).agg(
            collect_set("rank").alias("seen")
        )
        return _top_k_per_page(
            materialize_and_clean_shuffle(user_pages), catalogue, model.rank, k
        )

    order = [desc("appeal"), "rank"]
    no_threshold = lit(-math.inf)
    best = score_pages(users.withColumns({"page": lit(0), "bar": no_threshold}))
    if catalogue.count() > _PAGE_MOVIES:
        best = materialize_and_clean_shuffle(best)
        thresholds = best.filter(col("place") == k).select(
            "user_id", col("appeal").alias("bar")
        )
        user_pages = users.join(thresholds, "user_id", "left").withColumn(
            "bar", coalesce("bar", no_threshold)
        )
        rank_cutoff = _rank_cutoff_for_norm(
            catalogue, col("bar") / _l2_norm(lit(1.0), user_factors)
        )
        pages = when(
            rank_cutoff > _PAGE_MOVIES, sequence(lit(1), _page_index(rank_cutoff))
        )
        user_pages = materialize_and_clean_shuffle(
            user_pages.withColumn("page", explode(pages))
        )
        if not user_pages.isEmpty():
            best = top_k(best.union(score_pages(user_pages)), ["user_id"], order, k)

    recommendations = materialize_and_clean_shuffle(
        best.select(*USER_MOVIE_KEY, "place")
    )
    with_titles = salted_join(
        model.predict(recommendations), movies, ["movie_id"], like=recommendations
    )
    return with_titles.select(
        "user_id", "place", "movie_id", "title", "predicted_rating"
    )


def _page_index(rank: Column) -> Column:
    return floor((rank - 1) / _PAGE_MOVIES).cast("int")


def _l2_norm(first: Column, factors: list[str]) -> Column:
    return sqrt(sum((col(factor) ** 2 for factor in factors), first**2))


def _rank_movies_by_norm(model: RatingModel, movies: DataFrame) -> DataFrame:
    """Rank all catalogue movies by descending L2 norm (``length``), treating a negative bias as 0."""
    movie_factors = model.movies.hint("merge")
    catalogue = (
        movies.select("movie_id").join(movie_factors, "movie_id", "left").fillna(0.0)
    )
    norm = _l2_norm(
        greatest("movie_bias", lit(0.0)), get_factor_columns("movie", model.rank)
    )
    catalogue = materialize_and_clean_shuffle(
        catalogue.withColumns({"length": norm, "_shortness": -norm})
    )
    ranked = SlicedSeries.of(catalogue, [], ["_shortness", "movie_id"]).add(
        rank=row_number()
    )
    return materialize_and_clean_shuffle(ranked.to_df().drop("_shortness"))


def _rank_cutoff_for_norm(catalogue: DataFrame, length: Column) -> Column:
    """Return a rank beyond which no movie's norm exceeds ``length``, using a histogram of norms."""

    def bucket_index(norm: Column) -> Column:
        log_norm = log(greatest(norm / _SHORTEST, lit(1.0))) / math.log(_SHELL_RATIO)
        return (
            when(norm > 0, least(floor(log_norm) + 1, lit(_SHELLS)))
            .otherwise(0)
            .cast("int")
        )

    counts = dict(catalogue.groupBy(bucket_index(col("length"))).count().collect())
    cumulative_counts = itertools.accumulate(
        counts.get(i, 0) for i in range(_SHELLS, -1, -1)
    )
    # Bucket 0 holds the zero-norm movies, which qualify only when ``length`` is negative.
    min_bucket = when(length == 0, 1).otherwise(bucket_index(length))
    return get(lit(list(cumulative_counts)), _SHELLS - min_bucket).cast("long")


def _top_k_per_page(
    user_pages: DataFrame, catalogue: DataFrame, rank: int, k: int
) -> DataFrame:
    """Return the top ``k`` movies per user and ``page`` that are not ``seen`` and score above ``bar``."""
    spark = user_pages.sparkSession
    page_loads = dict(
        user_pages.groupBy("page").agg(F.sum(size("seen") + _READER_LOAD)).collect()
    )
    load_per_task = math.ceil(
        sum(page_loads.values()) / spark.sparkContext.defaultParallelism
    )
    tile_counts = [
        math.ceil(load / min(load_per_task, _TILE_LOAD)) for load in page_loads.values()
    ]
    layout = zip(page_loads, itertools.accumulate(tile_counts, initial=0), tile_counts)
    layout = broadcast(
        create_literal_df(spark, layout, "page int, first int, ways int")
    )

    def partition_by_tile(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(layout, "page").withColumn("share", salt)
        tile = (col("first") + col("share")).alias("tile")
        return salted.select(*df.columns, tile).repartitionById(
            max(1, sum(tile_counts)), "tile"
        )

    left = partition_by_tile(user_pages, pmod(F.hash("user_id"), "ways"))
    right = partition_by_tile(catalogue, explode(sequence(lit(0), col("ways") - 1)))
    dtypes = dict(user_pages.dtypes + catalogue.dtypes)
    schema = ", ".join(f"{name} {dtypes[name]}" for name in (*USER_MOVIE_KEY, "rank"))
    add_package_to_worker_path(spark)
    tiles = left.groupBy("tile").cogroup(right.groupBy("tile"))
    return tiles.applyInArrow(
        lambda users, page: _top_k_for_tile(users, page, rank, k),
        f"{schema}, appeal double, place int",
    )


def _top_k_for_tile(users: pa.Table, page: pa.Table, rank: int, k: int) -> pa.Table:
    def to_factor_matrix(table: pa.Table, side: str) -> np.ndarray:
        columns = [table[name].to_numpy() for name in get_factor_columns(side, rank)]
        return np.reshape(columns, (rank, len(table)))

    users = users.combine_chunks()
    page = page.sort_by("rank")
    user_factors = to_factor_matrix(users, "user")
    movie_factors = to_factor_matrix(page, "movie")
    biases = page["movie_bias"].to_numpy()
    ranks = page["rank"].to_numpy()
    thresholds = users["bar"].to_numpy()
    seen_counts = pc.list_value_length(users["seen"]).to_numpy()

    # Start with empty typed arrays, since a page with few users can have a tile with none.
    results = [[np.empty(0, dtype) for dtype in (int, int, float, np.int32)]]
    for group, candidates in _generate_candidates(
        user_factors, seen_counts + k, biases, movie_factors
    ):
        products = map(np.outer, user_factors[:, group], movie_factors[:, candidates])
        scores = sum(products, np.tile(biases[candidates], (len(group), 1)))
        seen = pc.list_flatten(users["seen"].take(group)).to_numpy()
        seen_idx = np.searchsorted(ranks[candidates], seen) % len(candidates)
        is_candidate = ranks[candidates[seen_idx]] == seen
        scores[
            np.repeat(np.arange(len(group)), seen_counts[group])[is_candidate],
            seen_idx[is_candidate],
        ] = -np.inf
        # Sort only scores at or above the k-th best. The sort is stable, so ties stay in rank order.
        kth = max(0, len(candidates) - k)
        kth_scores = np.partition(scores, kth)[:, [kth]]
        row, column = np.nonzero(
            (scores >= kth_scores) & (scores > thresholds[group, None])
        )
        column = column[np.lexsort((-scores[row, column], row))]
        place = np.arange(len(row)) - np.searchsorted(row, row) + 1
        row, column, place = (values[place <= k] for values in (row, column, place))
        results.append(
            (
                group[row],
                candidates[column],
                scores[row, column],
                place.astype(np.int32),
            )
        )

    user_idx, movie_idx, scores, place = map(np.concatenate, zip(*results))
    ids = [users["user_id"].take(user_idx), page["movie_id"].take(movie_idx)]
    return pa.table(
        [*ids, ranks[movie_idx], scores, place],
        [*USER_MOVIE_KEY, "rank", "appeal", "place"],
    )


def _generate_candidates(
    user_factors: np.ndarray,
    top_n: np.ndarray,
    biases: np.ndarray,
    movie_factors: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield user groups, each with candidate movies that include every member's ``top_n`` best.

    The bounding box of a group's factors gives lower and upper bounds on each movie's score. A
    movie is pruned once enough others are guaranteed to score higher, and a group is bisected
    until it fits in one score batch or has a single user.
    """
    stack = [(np.arange(len(top_n)), np.arange(len(biases)))] if len(top_n) else []
    while stack:
        group, candidates = stack.pop()
        low = user_factors[:, group].min(1, keepdims=True)
        high = user_factors[:, group].max(1, keepdims=True)
        if (max_n := top_n[group].max()) < len(candidates):
            bias = biases[candidates]
            factors = movie_factors.take(candidates, 1)
            lower_bounds = bias + np.minimum(low * factors, high * factors).sum(0)
            upper_bounds = bias + np.maximum(low * factors, high * factors).sum(0)
            threshold = np.partition(lower_bounds, -max_n)[-max_n]
            candidates = candidates[
                upper_bounds >= threshold - _MARGIN * (1 + abs(threshold))
            ]
        if len(group) == 1 or len(group) * len(candidates) <= _SCORES_AT_ONCE:
            yield group, candidates
        else:
            if len(user_factors):
                group = group[np.argsort(user_factors[np.argmax(high - low), group])]
            stack += [(half, candidates) for half in np.array_split(group, 2)]
