"""Biased matrix factorization: ``mean + user bias + movie bias + dot(user factors, movie factors)``.

The model is fitted by alternating least squares. Unlike MLlib's ALS, this implementation has bias
terms, supports 64-bit ids, and never shuffles all ratings of a popular movie to one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from tallyflow.operators.ratings import USER_MOVIE_KEY, RATING_SCALE
from tallyflow.operators.regression import GroupedRidge
from tallyflow.operators.skew import Salt, salted_join
from tallyflow.session import kept_in_place, materialize_and_clean_shuffle

# Regularization strength: the number of pseudo-ratings at the global mean per user and movie.
DAMPING = 5.0
# Target maximum number of user-movie pairs per block. It affects only partitioning.
_PAIRS_PER_BLOCK = 8_000_000


def get_factor_columns(side: str, rank: int) -> list[str]:
    """Return the factor column names for ``"user"`` or ``"movie"``."""
    return [f"{side}_factor_{index}" for index in range(rank)]


@dataclass(frozen=True)
class RatingModel:
    """A fitted model. Each row of ``users`` and ``movies`` has an id, a bias and ``rank`` factors."""

    mean: float
    rank: int
    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        rank: int = 3,
        iterations: int = 5,
        damping: float = DAMPING,
    ) -> RatingModel:
        """Fit the model to rows with a non-null user, movie and rating. Rank 0 fits biases only.

        Each iteration solves for the movie parameters with the users fixed, then the reverse.
        """
        pairs = materialize_and_clean_shuffle(
            ratings.dropna(subset=[*USER_MOVIE_KEY, "rating"])
            .groupBy(*USER_MOVIE_KEY)
            .agg(count("*").alias("n"), avg("rating").alias("rating"))
        )
        global_mean = try_divide(F.sum(col("n") * col("rating")), F.sum("n"))
        mean = pairs.agg(coalesce(global_mean, lit(sum(RATING_SCALE) / 2))).first()[0]

        users = None
        with (
            _prepare_als_step(
                pairs, "user", "movie", mean, rank, damping
            ) as fit_movies,
            _prepare_als_step(pairs, "movie", "user", mean, rank, damping) as fit_users,
        ):
            for _ in range(iterations):
                movies = fit_movies(users)
                users = fit_users(movies)
            return cls(mean, rank, users, movies)

    def score(self) -> Column:
        """Return the raw prediction from joined model columns. Unknown users and movies add 0."""
        factor_pairs = zip(
            get_factor_columns("user", self.rank),
            get_factor_columns("movie", self.rank),
        )
        terms = [
            col("user_bias"),
            col("movie_bias"),
            *(col(u) * col(m) for u, m in factor_pairs),
        ]
        return sum((coalesce(term, lit(0.0)) for term in terms), lit(self.mean))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a non-null ``predicted_rating``, clamped to the rating scale."""
        with_movie_df = salted_join(pairs, self.movies, ["movie_id"], "left")
        joined_df = salted_join(
            with_movie_df, self.users, ["user_id"], "left", like=pairs
        )
        min_rating, max_rating = map(lit, RATING_SCALE)
        prediction = greatest(min_rating, least(self.score(), max_rating))
        return joined_df.select(*pairs.columns, prediction.alias("predicted_rating"))


def _init_parameters(side: str, rank: int) -> dict[str, Column]:
    """Return a zero bias and small factors derived from a hash of the id, for reproducible fits."""
    factors = {
        f: xxhash64(f"{side}_id", lit(f)) / 2.0**64
        for f in get_factor_columns(side, rank)
    }
    return {f"{side}_bias": lit(0.0), **factors}


@contextmanager
def _prepare_als_step(
    pairs: DataFrame, given: str, fitted: str, mean: float, rank: int, damping: float
) -> Iterator[Callable[[DataFrame | None], DataFrame]]:
    """Yield a function that solves for the ``fitted`` side with the ``given`` side held fixed.

    The function takes the given side's parameters, or ``None`` to use their initial values.

    The ratings are partitioned once, into blocks by the fitted side's id, and are not reshuffled.
    An iteration sends each given id's parameters once to every block that needs them. The normal
    equations, which are several times as wide, are solved within the block.

    The ratings of a hot key would skew its block, so they are co-partitioned with the given side's
    parameters instead. Only their partial sums are shuffled, one row per hot key and task.
    """
    features = dict(
        zip(get_factor_columns(fitted, rank), map(col, get_factor_columns(given, rank)))
    )
    residual = col("rating") - mean - col(f"{given}_bias")
    ridge = GroupedRidge(
        {f"{fitted}_bias": lit(1.0), **features}, residual, col("n"), damping
    )
    given_id = f"{given}_id"
    fitted_id = f"{fitted}_id"
    # Each extra block replicates more parameters, so use no more blocks than needed.
    num_cores = pairs.sparkSession.sparkContext.defaultParallelism
    num_blocks = num_cores * max(
        1, math.ceil(pairs.count() / (num_cores * _PAIRS_PER_BLOCK))
    )
    join_keys = [given_id, "_block"]

    def partition_by_block(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_blocks, "_block").sortWithinPartitions(*join_keys)

    def partition_by_given_id(df: DataFrame) -> DataFrame:
        return df.repartition(num_blocks, given_id).sortWithinPartitions(given_id)

    is_hot = Salt.fit(pairs, [fitted_id]).splits()
    with_block_df = pairs.filter(~is_hot).withColumn(
        "_block", pmod(F.hash(fitted_id), num_blocks)
    )

    with ExitStack() as stack:
        regular_df = stack.enter_context(
            kept_in_place(partition_by_block(with_block_df))
        )
        hot_df = stack.enter_context(
            kept_in_place(partition_by_given_id(pairs.filter(is_hot)))
        )
        id_blocks_df = (
            regular_df.select(*join_keys).distinct().repartition(num_blocks, given_id)
        )
        routing_df = id_blocks_df.groupBy(given_id).agg(
            collect_list("_block").alias("_block")
        )
        routing_df = stack.enter_context(
            kept_in_place(routing_df.sortWithinPartitions(given_id))
        )

        def solve(regular_input_df: DataFrame, hot_input_df: DataFrame) -> DataFrame:
            solved_df = ridge.fit(regular_input_df, [fitted_id, "_block"]).drop(
                "_block"
            )
            return materialize_and_clean_shuffle(
                solved_df.union(ridge.fit(hot_input_df, [fitted_id]))
            )

        def fit(given_params: DataFrame | None) -> DataFrame:
            if given_params is None:
                initial_params = _init_parameters(given, rank)
                return solve(
                    regular_df.withColumns(initial_params),
                    hot_df.withColumns(initial_params),
                )
            with kept_in_place(partition_by_given_id(given_params)) as params_df:
                replicated_df = routing_df.join(params_df.hint("merge"), given_id)
                replicated_df = partition_by_block(
                    replicated_df.withColumn("_block", explode("_block"))
                )
                regular_input_df = regular_df.join(
                    replicated_df.hint("merge"), join_keys
                )
                return solve(
                    regular_input_df, hot_df.join(params_df.hint("merge"), given_id)
                )

        yield fit


def compute_adjusted_ratings(
    ratings: DataFrame, movies: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return each listed movie's mean rating, raw and adjusted for user bias and rating count."""
    valid_df = ratings.select(*USER_MOVIE_KEY, "rating").dropna()
    matched_df = salted_join(
        valid_df, movies.select("movie_id"), ["movie_id"], "left_semi"
    )
    model = RatingModel.fit(matched_df, rank=0, iterations=iterations)
    stats_df = valid_df.groupBy("movie_id").agg(
        count("*").alias("ratings"), avg("rating").alias("avg_rating")
    )
    adjusted_rating = (model.mean + col("movie_bias")).alias("adjusted_rating")
    return stats_df.join(model.movies, "movie_id").select(
        *stats_df.columns, adjusted_rating
    )
