"""Backtest jobs: train a model on historical data, score a later holdout and report the error."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, sqrt

from tallyflow.functions.times import timestamp_ntz_lit
from tallyflow.operators.forecast import NoiseForecast, hourly_volumes
from tallyflow.operators.rating_model import RatingModel
from tallyflow.session import materialize
from tallyflow.sources.csv_files import write_csv
from tallyflow.sources.tables import write_table


def backtest_ratings(
    ratings: DataFrame, cutoff_epoch: int, output_folder: str
) -> dict[str, DataFrame]:
    """Train on ratings before ``cutoff_epoch`` and predict the rest, skipping incomplete rows.

    Writes and returns ``predictions`` and ``errors``.
    """
    non_null_df = ratings.select(
        "user_id", "movie_id", "rating_epoch", "rating"
    ).dropna()
    is_holdout = col("rating_epoch") >= cutoff_epoch
    model = RatingModel.fit(non_null_df.filter(~is_holdout))
    scored_df = model.predict(non_null_df.filter(is_holdout))
    return _write_backtest_report(
        scored_df, "rating", "predicted_rating", model.mean, output_folder
    )


def backtest_noise(
    readings: DataFrame, cutoff_hour: datetime, output_folder: str
) -> dict[str, DataFrame]:
    """Train on the hourly volumes before ``cutoff_hour`` and forecast the rest.

    Writes and returns ``predictions`` and ``errors``.
    """
    hourly_df = materialize(hourly_volumes(readings))
    is_holdout = col("hour_start") >= timestamp_ntz_lit(cutoff_hour)
    model = NoiseForecast.fit(hourly_df.filter(~is_holdout))
    scored_df = model.predict(hourly_df.filter(is_holdout))
    return _write_backtest_report(
        scored_df, "actual_volume", "predicted_volume", model.mean, output_folder
    )


def _write_backtest_report(
    scored_df: DataFrame,
    label_col: str,
    prediction_col: str,
    training_mean: float,
    output_folder: str,
) -> dict[str, DataFrame]:
    """Write the predictions, and the RMSE of both the model and a training-mean baseline."""
    predictions = write_table(scored_df, f"{output_folder}/predictions")
    errors = predictions.agg(
        count("*").alias("held_out_rows"),
        sqrt(avg((col(label_col) - col(prediction_col)) ** 2)).alias("model_rmse"),
        sqrt(avg((col(label_col) - training_mean) ** 2)).alias("training_mean_rmse"),
    )
    return {
        "predictions": predictions,
        "errors": write_csv(errors, f"{output_folder}/errors.csv"),
    }
