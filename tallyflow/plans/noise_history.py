"""Batch jobs over historical noise readings.

``source`` may be a store, a Parquet table or a database table.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators.breaches import breach_summary, daily_breach_summary
from tallyflow.operators.noise import sort_and_number_readings, get_time_order_columns
from tallyflow.operators.time_ranges import resolve_range
from tallyflow.sensors import BREACH_THRESHOLD
from tallyflow.sources.csv_files import write_csv
from tallyflow.sources.history import ReadingsSource, read_time_range
from tallyflow.sources.stores import volume_store
from tallyflow.sources.tables import write_table


def run_noise_report(
    spark: SparkSession,
    source: ReadingsSource,
    start: datetime | str | None,
    end: datetime | str | None,
    now: datetime,
    threshold: float = BREACH_THRESHOLD,
) -> DataFrame:
    """Summarize each device's breaches in a time range.

    Falls back to the 24 hours up to ``now`` if either bound is missing or invalid.
    """
    readings = read_time_range(
        spark, source, volume_store, *resolve_range(start, end, now)
    )
    return breach_summary(readings, threshold, order=get_time_order_columns(readings))


def run_range_export(
    spark: SparkSession,
    source: ReadingsSource,
    start: datetime,
    end: datetime,
    output_folder: str,
) -> DataFrame:
    """Write a range as one numbered series, oldest first, to ``readings.csv`` and return it."""
    readings = read_time_range(spark, source, volume_store, start, end)
    return write_csv(
        sort_and_number_readings(readings, get_time_order_columns(readings)),
        f"{output_folder}/readings.csv",
    )


def run_daily_breaches(
    spark: SparkSession,
    source: ReadingsSource,
    table_path: str,
    day: date | None = None,
    threshold: float = BREACH_THRESHOLD,
) -> DataFrame:
    """Recompute one ``day`` of the daily breach table, or all days, and return the whole table."""
    bounds = (
        [datetime.combine(day, time_of_day) for time_of_day in (time.min, time.max)]
        if day
        else []
    )
    readings = read_time_range(spark, source, volume_store, *bounds)
    summary = daily_breach_summary(
        readings, threshold, order=get_time_order_columns(readings)
    )
    if day is None:
        writer = summary.hint("rebalance", "reading_date").write.partitionBy(
            "reading_date"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            table_path, mode="overwrite"
        )
    else:
        # Overwrite the partition path directly, so it is cleared if the day no longer has readings.
        write_table(summary.drop("reading_date"), f"{table_path}/reading_date={day}")
    return (
        spark.read.schema(summary.schema).parquet(table_path).select(*summary.columns)
    )
