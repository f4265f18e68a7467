"""Batch job that builds the traffic analysis view's tables for a lookback window."""

from __future__ import annotations

import functools
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators.history import sensor_series
from tallyflow.operators.traffic import TrafficAnalysis
from tallyflow.sensors import LOOKBACK_HOURS, NOISE_FLOOR
from tallyflow.session import run_concurrently
from tallyflow.sources.history import ReadingsSource, read_time_range
from tallyflow.sources.stores import sensor_store
from tallyflow.sources.tables import write_table


def run_traffic_report(
    spark: SparkSession,
    source: ReadingsSource,
    output_folder: str,
    now: datetime,
    hours: float = LOOKBACK_HOURS,
    floor: float = NOISE_FLOOR,
) -> dict[str, DataFrame]:
    """Write the ``summary``, ``hourly_profile``, ``histograms`` and ``series`` tables.

    ``source`` may be a store, a Parquet table or a database table. The time range starts ``hours``
    before ``now`` and has no upper bound. Returns the written tables by name.
    """
    readings = read_time_range(
        spark, source, sensor_store, now - timedelta(hours=hours)
    )
    analysis = TrafficAnalysis.of(readings, floor)
    report_builders = {
        "summary": analysis.summary,
        "hourly_profile": analysis.hourly_profile,
        "histograms": analysis.histograms,
        "series": lambda: sensor_series(readings, floor),
    }

    def write_report(name: str) -> DataFrame:
        return write_table(report_builders[name](), f"{output_folder}/{name}")

    written_reports = run_concurrently(
        spark, *(functools.partial(write_report, name) for name in report_builders)
    )
    return dict(zip(report_builders, written_reports))
