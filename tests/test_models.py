"""Check fitted models against reference implementations and held-out data."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from tallyflow.operators import recommendations
from tallyflow.operators.calibration import fit_intensity_bands, fit_noise_floor
from tallyflow.operators.rating_model import RatingModel, get_factor_columns
from tallyflow.operators.recommendations import recommend
from tallyflow.operators.regression import GroupedRidge
from tallyflow.plans.backtests import backtest_noise, backtest_ratings
from tallyflow.queries import noise, ratings
from tallyflow.session import MIN_SLICE_ROWS
from tallyflow.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    at,
    bytes_on_disk,
    measure_shuffle_bytes,
    make_reading_records,
    rows,
    settings,
    list_shuffle_files,
    table,
    volumes,
)

SOUNDS = {
    "wide": [random.Random(i).lognormvariate(4.5, 0.9) for i in range(400)],
    "edges": [70.0, 70.0, 85.0, 50.0, -1.0],
    "stuck": [512.1] * 7,
    "quiet": [20.0],
    "tail": [3.0**i for i in range(30)],
}


@pytest.fixture(params=["whole", "cut"])
def sounds(spark, request):
    records = []
    for device, values in SOUNDS.items():
        entries = [("SOUND", value, 0) for value in [None, *values]]
        records += make_reading_records([("sound", 99, 0), *entries], device)
    with settings(spark, {MIN_SLICE_ROWS.key: 2} if request.param == "cut" else {}):
        yield table(spark, "sensor_readings", records)


def test_intensity_bands_match_reference_kmeans(sounds):
    expected = []
    for device, values in SOUNDS.items():
        audible, centroids = [v for v in values if v >= 50], [62.5, 77.5, 92.5]
        for _ in range(20):
            edges = [(a + b) / 2 for a, b in zip(centroids, centroids[1:])]
            bands = [
                [v for v in audible if sum(v >= e for e in edges) == i]
                for i in range(3)
            ]
            centroids = [
                statistics.mean(band) if band else c
                for band, c in zip(bands, centroids)
            ]
        if audible:
            expected += zip(
                [device] * 3, ["low", "medium", "high"], centroids, map(len, bands)
            )
    assert_rows_equal(fit_intensity_bands(sounds).collect(), expected)


def test_noise_floor_matches_reference_sigma_clipping(sounds):
    expected = []
    for device, values in SOUNDS.items():
        inliers = values
        for _ in range(10):
            threshold = statistics.mean(inliers) + 2 * statistics.pstdev(inliers) + 1e-6
            inliers = [value for value in inliers if value <= threshold]
        stats = (f(inliers) for f in (len, statistics.mean, statistics.pstdev, max))
        expected.append((device, len(values), *stats))
    assert_rows_equal(fit_noise_floor(sounds).collect(), expected)


def test_grouped_ridge_matches_closed_form_solution(spark):
    data = np.random.default_rng(0).uniform(0.1, 3, size=(2, 20, 5))
    records = [(group, *map(float, row)) for group in range(2) for row in data[group]]
    df = table(
        spark, "g int, a double, b double, c double, y double, w double", records
    )
    ridge = GroupedRidge({name: col(name) for name in "abc"}, col("y"), col("w"), 0.7)
    for group, *coefficients in ridge.fit(df, ["g"]).collect():
        x = data[group, :, :3]
        y = data[group, :, 3]
        w = data[group, :, 4]
        solution = np.linalg.solve(x.T * w @ x + 0.7 * np.eye(3), x.T * w @ y)
        assert coefficients == pytest.approx(solution)


def test_rating_predictions_beat_mean_baseline_without_leakage(
    spark, data_dir, tmp_path
):
    ratings_df = read_table(spark, data_dir, "movie_ratings")
    cutoff = ratings.HELD_OUT_FROM
    cold_start_df = table(
        spark, "movie_ratings", [(-1, -1, 3.0, cutoff)] * 2 + [(None, 1, 3.0, cutoff)]
    )
    ratings_df = ratings_df.union(cold_start_df)
    result = backtest_ratings(ratings_df, cutoff, str(tmp_path / "first"))
    count, model_error, baseline_error = result["errors"].first()
    assert count == ratings_df.dropna().filter(col("rating_epoch") >= cutoff).count()
    assert model_error <= 0.95 * baseline_error
    assert all(
        0.5 <= row.predicted_rating <= 5 for row in result["predictions"].collect()
    )

    altered = when(col("rating_epoch") >= cutoff, 5.5 - col("rating")).otherwise(
        col("rating")
    )
    rerun = backtest_ratings(
        ratings_df.withColumn("rating", altered), cutoff, str(tmp_path / "second")
    )
    assert_rows_equal(
        *(rows(run["predictions"].drop("rating")) for run in (result, rerun))
    )


def test_als_iteration_shuffles_few_bytes_per_rating(spark):
    count = 100_000
    ratings_df = spark.range(count).select(
        pmod(xxhash64("id", lit("user")), 500).alias("user_id"),
        pmod(xxhash64("id", lit("movie")), 500).alias("movie_id"),
        (pmod(xxhash64("id"), 10) / 2 + 0.5).alias("rating"),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 128}):
        one_iter_bytes = measure_shuffle_bytes(
            spark, lambda: RatingModel.fit(ratings_df, iterations=1)
        )
        two_iter_bytes = measure_shuffle_bytes(
            spark, lambda: RatingModel.fit(ratings_df, iterations=2)
        )
    assert 0 < two_iter_bytes - one_iter_bytes < 40 * count


def generate_ratings(spark, count, users, movies):
    return spark.range(count).select(
        pmod(xxhash64("id", lit("user")), users).alias("user_id"),
        pmod(xxhash64("id", lit("movie")), movies).alias("movie_id"),
        (pmod(xxhash64("id"), 10) / 2 + 0.5).alias("rating"),
    )


def test_als_iteration_shuffles_parameters_but_not_normal_equations(spark):
    # Nearly every id is unique, so each rating has its own parameters and normal equations.
    count = 20_000
    ratings_df = generate_ratings(spark, count, users=10**7, movies=10**7)
    two_iter_bytes = measure_shuffle_bytes(
        spark, lambda: RatingModel.fit(ratings_df, iterations=2)
    )
    three_iter_bytes = measure_shuffle_bytes(
        spark, lambda: RatingModel.fit(ratings_df, iterations=3)
    )
    assert 0 < three_iter_bytes - two_iter_bytes < 220 * count


@pytest.mark.parametrize("slice_rows", [2, 50_000])
def test_rating_model_matches_reference_als_with_and_without_hot_keys(
    spark, slice_rows
):
    rng = random.Random(8)
    pairs = [(rng.randrange(60), rng.randrange(60)) for _ in range(150)]
    pairs += [pair for other_id in range(80) for pair in ((0, other_id), (other_id, 0))]
    records = [(*pair, rng.randint(1, 10) / 2, 0) for pair in pairs + pairs[:30]]
    with settings(spark, {MIN_SLICE_ROWS.key: slice_rows}):
        model = RatingModel.fit(
            table(spark, "movie_ratings", records), 2, 2, damping=3.0
        )

    user_ids, movie_ids, rating_values, _ = map(np.array, zip(*records))

    def solve(ids, fixed_params):
        x = np.column_stack([np.ones(len(ids)), fixed_params[:, 1:]])
        y = rating_values - rating_values.mean() - fixed_params[:, 0]
        groups = ((x[ids == i], y[ids == i]) for i in range(80))
        return np.array(
            [np.linalg.solve(a.T @ a + 3 * np.eye(3), a.T @ b) for a, b in groups]
        )

    initial_factors = [
        xxhash64("id", lit(name)) / 2.0**64 for name in get_factor_columns("user", 2)
    ]
    user_params = np.array(spark.range(80).select(lit(0.0), *initial_factors).collect())
    for _ in range(2):
        movie_params = solve(movie_ids, user_params[user_ids])
        user_params = solve(user_ids, movie_params[movie_ids])
    for fitted, expected in ((model.users, user_params), (model.movies, movie_params)):
        assert_rows_equal(
            fitted.collect(), [(i, *row) for i, row in enumerate(expected.tolist())]
        )


def test_synthetic_preferences_generalize_to_unseen_pairs(spark, tiny_slices, tmp_path):
    rng = random.Random(7)
    records = [
        (2**40 + user, -movie, 4.5 if (user + movie) % 2 else 1.5, rng.randrange(100))
        for user in range(60)
        for movie in range(30)
    ]
    records += [
        (None, 0, 3.0, 99),
        (1, None, 3.0, 0),
        (1, 0, None, 99),
        (1, 0, 3.0, None),
    ]
    records += [(1, 0, 3.0, 0)] * 600
    result = backtest_ratings(table(spark, "movie_ratings", records), 80, str(tmp_path))
    _, model_error, baseline_error = result["errors"].first()
    assert model_error < baseline_error / 4


def test_recommendations_match_preferences_and_exclude_rated_movies(spark, tiny_slices):
    rng = random.Random(4)
    movie_ids = range(2**35, 2**35 + 50)
    # Users like movies whose id has the same parity as their own.
    records = [
        (user, movie, 4.5 if (user + movie) % 2 == 0 else 1.5, 0)
        for user in range(80)
        for movie in rng.sample(movie_ids, 20)
    ]
    records += [(100, movie, None, None) for movie in movie_ids[3:]]
    records += [
        (101, None, 5.0, 0),
        (None, movie_ids[0], 5.0, 0),
        *[(102, 7, 5.0, 0)] * 30,
    ]
    ratings_df = table(spark, "movie_ratings", records)
    movies = table(spark, "movies", [(movie, None, None) for movie in movie_ids])

    recs_by_user = {}
    for row in sorted(
        recommend(RatingModel.fit(ratings_df), ratings_df, movies).collect()
    ):
        recs_by_user.setdefault(row.user_id, []).append(row)
    assert recs_by_user.keys() == {*range(80), 100, 101, 102}
    for user, recs in recs_by_user.items():
        unrated = set(movie_ids) - {
            movie for rater, movie, _, _ in records if rater == user
        }
        scores = [row.predicted_rating for row in recs]
        assert len({row.movie_id for row in recs} & unrated) == len(recs)
        assert len(recs) == min(10, len(unrated))
        assert [row.place for row in recs] == list(range(1, len(recs) + 1))
        assert scores == sorted(scores, reverse=True)
    hits = [
        (user + row.movie_id) % 2 == 0
        for user in range(80)
        for row in recs_by_user[user]
    ]
    assert statistics.mean(hits) > 0.95


def test_recommendations_are_exact_top_ten_for_six_factor_model(spark):
    rng = np.random.default_rng(3)
    user_params = rng.normal(0, 0.6, (40, 7))
    movie_params = rng.normal(0, 0.3, (2500, 7)) * rng.uniform(0, 1, (2500, 1))
    scores = movie_params[:, 0] + user_params[:, 1:] @ movie_params[:, 1:].T

    def make_params_df(side, values):
        columns = [
            f"{name} double" for name in (f"{side}_bias", *get_factor_columns(side, 6))
        ]
        records = [(i, *row) for i, row in enumerate(values.tolist())]
        return table(spark, ", ".join([f"{side}_id long", *columns]), records)

    model = RatingModel(
        3.0,
        6,
        make_params_df("user", user_params),
        make_params_df("movie", movie_params),
    )
    # Each user has rated their top-scoring movies; the last has only a few low-scoring ones left.
    rankings = np.argsort(-scores).tolist()
    rated_counts = [*range(1, 391, 10), 2300]
    rating_records = [
        (u, movie, 5.0, 0)
        for u in range(40)
        for movie in rankings[u][: rated_counts[u]]
    ]
    movies = table(
        spark, "movies", [(movie, None, None) for movie in range(len(movie_params))]
    )
    recs_df = recommend(model, table(spark, "movie_ratings", rating_records), movies)
    assert rows(recs_df, "user_id", "place", "movie_id") == [
        (user, position + 1, rankings[user][rated_counts[user] + position])
        for user in range(40)
        for position in range(10)
    ]


def make_factor_model(spark, users, movies):
    """Build a model from user and movie arrays whose row ``i`` holds id ``i``'s bias and factors."""
    rank, param_dfs = users.shape[1] - 1, []
    for side, values in (("user", users), ("movie", movies)):
        columns = [
            f"{name} double"
            for name in (f"{side}_bias", *get_factor_columns(side, rank))
        ]
        records = [(i, *row) for i, row in enumerate(values.tolist())]
        param_dfs.append(
            table(spark, ", ".join([f"{side}_id long", *columns]), records)
        )
    return RatingModel(3.0, rank, *param_dfs)


def test_scored_pairs_are_not_shuffled_when_highest_norm_movies_score_low(spark):
    rng = np.random.default_rng(5)
    user_params = rng.normal(0, 0.3, (1000, 4))
    movie_params = rng.normal(0, 0.3, (2000, 4))
    movie_params[:200] += [-9, 3, 0, 0]
    ratings_df = table(
        spark,
        "movie_ratings",
        [(user, user, 5.0, 0) for user in range(len(user_params))],
    )
    movies = table(
        spark, "movies", [(movie, None, None) for movie in range(len(movie_params))]
    )
    model = make_factor_model(spark, user_params, movie_params)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: recommend(model, ratings_df, movies).collect()
        )
    assert shuffle_bytes < 5 * len(user_params) * len(movie_params)


def test_recommend_cleans_up_intermediate_shuffle_files(spark):
    ratings_df = generate_ratings(spark, 100_000, users=5000, movies=3000)
    movies = table(spark, "movies", [(movie, None, None) for movie in range(3000)])
    existing_files = list_shuffle_files(spark)
    results = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: results.append(
            recommend(RatingModel.fit(ratings_df), ratings_df, movies)
        ),
    )
    assert (
        bytes_on_disk(list_shuffle_files(spark) - existing_files) < shuffle_bytes / 200
    )
    assert results[0].count() == 10 * 5000


@pytest.mark.parametrize("rank", [0, 3])
def test_paginated_recommendations_match_full_ranking(spark, monkeypatch, rank):
    monkeypatch.setattr(recommendations, "_PAGE_MOVIES", 700)
    rng = np.random.default_rng(6)
    # Multiples of 0.25 produce many exact ties in both scores and norms.
    user_params, movie_params = (
        rng.integers(-4, 5, (count, rank + 1)) / 4 for count in (600, 2000)
    )
    scores = movie_params[:, 0] + user_params[:, 1:] @ movie_params[:, 1:].T
    squared_norms = np.maximum(movie_params[:, 0], 0) ** 2 + (
        movie_params[:, 1:] ** 2
    ).sum(1)
    rankings = [
        np.lexsort((-squared_norms, -user_scores)).tolist() for user_scores in scores
    ]
    rated_counts = [2000, 1996, 1500, *(user % 20 + 1 for user in range(597))]
    records = [
        (u, movie, 5.0, 0)
        for u, count in enumerate(rated_counts)
        for movie in rankings[u][:count]
    ]
    movies = table(
        spark, "movies", [(movie, None, None) for movie in range(len(movie_params))]
    )
    recs_df = recommend(
        make_factor_model(spark, user_params, movie_params),
        table(spark, "movie_ratings", records),
        movies,
    )
    assert rows(recs_df, "user_id", "place", "movie_id") == [
        (user, position, movie)
        for user, count in enumerate(rated_counts)
        for position, movie in enumerate(rankings[user][count : count + 10], 1)
    ]


def test_noise_forecast_beats_mean_baseline_without_leakage(spark, data_dir, tmp_path):
    readings = read_table(spark, data_dir, "volume_readings")
    readings = readings.union(
        volumes(spark, [(5, 2424), (6, None)], device="never seen")
    )
    result = backtest_noise(readings, noise.HELD_OUT_FROM, str(tmp_path / "first"))
    _, model_error, baseline_error = result["errors"].first()
    assert model_error < baseline_error
    assert all(
        0 <= row.predicted_volume <= 1023 for row in result["predictions"].collect()
    )

    altered = expr("if(read_at >= timestamp_ntz'2025-04-14', 1023 - volume, volume)")
    rerun = backtest_noise(
        readings.withColumn("volume", altered), noise.HELD_OUT_FROM, str(tmp_path)
    )
    assert_rows_equal(
        *(rows(run["predictions"].drop("actual_volume")) for run in (result, rerun))
    )


def test_noise_forecast_learns_weekly_seasonality_per_device(spark, tmp_path):
    def get_office_volume(hour):
        timestamp = at(hours=hour)
        return 800 if timestamp.weekday() < 5 and 8 <= timestamp.hour < 17 else 50

    hours = range(-24 * 28, 24 * 7)
    readings = volumes(
        spark, [(3600 * hour, get_office_volume(hour)) for hour in hours], "office"
    )
    readings = readings.union(
        volumes(spark, [(3600 * hour, 300) for hour in hours], "plant")
    )
    _, model_error, baseline_error = backtest_noise(readings, at(), str(tmp_path))[
        "errors"
    ].first()
    assert model_error < baseline_error / 3
