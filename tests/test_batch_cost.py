"""Check that a micro-batch reads only its own devices and time ranges, regardless of store size."""

import pytest

from tallyflow.streaming.buffers import NoiseMonitor
from tallyflow.streaming.correlation import LiveCorrelation
from tallyflow.streaming.refresh import RefreshedTrafficReport
from tallyflow.streaming.runner import AVAILABLE_NOW, await_queries
from tests.support import FileFeed, at, measure_input_rows

# Measured in input rows. Parquet skips data at page granularity, so a lookup reads a few pages.
SMALL_BYTE_BUDGET = 6 * 1024


def volume_messages(devices, hours):
    return [
        ("volumes", 0, i, f"room-{device}", at(i, hours=hour), b"24")
        for device in range(devices)
        for hour in range(hours)
        for i in range(100)
    ]


def sensor_readings(devices, hours):
    return [
        (
            "sensors",
            0,
            i,
            f"kerb-{device}",
            sensor_type,
            60.0,
            at(i, hours=hour),
            at(hours=5),
        )
        for device in range(devices)
        for hour in range(hours)
        for i in range(100)
        for sensor_type in ("SOUND", "DISTANCE")
    ]


@pytest.mark.parametrize(
    "view_type, records, summary_rows",
    [
        (NoiseMonitor, volume_messages, 0),
        (LiveCorrelation, sensor_readings, 0),
        # Report sections are fully rebuilt from three summary rows per device and hour.
        (RefreshedTrafficReport, sensor_readings, 8 * 3 * 300 * 5),
    ],
    ids=["buffers", "correlation", "report"],
)
def test_late_single_device_batch_avoids_full_scan(
    spark, tmp_path, view_type, records, summary_rows
):
    feed = FileFeed(tmp_path / "in", records.__name__)
    view = view_type(spark, str(tmp_path / "view"))
    source = feed.topic if view_type is NoiseMonitor else feed.stream(spark)
    feed.add([])
    feed.add(records(devices=300, hours=5))
    await_queries(view.start(source, AVAILABLE_NOW))
    feed.add(records(devices=1, hours=1)[:4])
    rows_read = measure_input_rows(
        spark, lambda: await_queries(view.start(source, AVAILABLE_NOW))
    )
    assert 4 < rows_read < SMALL_BYTE_BUDGET + summary_rows


def test_backlog_is_scanned_only_for_ingestion(spark, tmp_path):
    feed = FileFeed(tmp_path / "in", "sensor_readings")
    backlog = [
        (*record[:-1], at(hours=20)) for record in sensor_readings(devices=5, hours=20)
    ]
    feed.add(backlog)
    report = RefreshedTrafficReport(spark, str(tmp_path / "view"), hours=1)
    rows_read = measure_input_rows(
        spark, lambda: await_queries(report.start(feed.stream(spark), AVAILABLE_NOW))
    )
    # One pass computes the range boundaries of the store's files, and a second writes them.
    assert rows_read < 2.5 * len(backlog)


def test_retune_scans_lookback_window_once(spark, tmp_path):
    feed = FileFeed(tmp_path / "in", "sensor_readings")
    stored_records = sensor_readings(devices=5, hours=10)
    feed.add(stored_records)
    report = RefreshedTrafficReport(spark, str(tmp_path / "view"))
    await_queries(report.start(feed.stream(spark), AVAILABLE_NOW))
    assert measure_input_rows(
        spark, lambda: report.retune(hours=5, floor=30)
    ) < 1.5 * len(stored_records)


def test_correlation_scans_input_once(spark, tmp_path):
    feed = FileFeed(tmp_path / "in", "sensor_readings")
    backlog = sensor_readings(devices=5, hours=10)
    feed.add(backlog)
    view = LiveCorrelation(spark, str(tmp_path / "view"))
    rows_read = measure_input_rows(
        spark, lambda: await_queries(view.start(feed.stream(spark), AVAILABLE_NOW))
    )
    assert rows_read < 1.1 * len(backlog)
