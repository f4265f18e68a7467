from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tallyflow.operators import breaches
from tallyflow.plans.noise_history import (
    run_daily_breaches,
    run_noise_report,
    run_range_export,
)
from tests.support import at, column, rows, volumes

pytestmark = pytest.mark.usefixtures("tiny_slices")

SECOND, DAY = 1_000_000, 86_400
SERIES = {
    0: 900,
    1: 1001,
    2: 1023,
    4: 1010,
    5: 1000,
    6: 1005,
    7: 24,
    8: 1002,
    10: 1003,
}.items()


def write_volume_series(spark, path, series):
    volumes(spark, series).write.parquet(str(path))
    return str(path)


def test_runs_episodes_and_summary_are_consistent(spark):
    readings = volumes(spark, SERIES)
    runs = breaches.label_runs(readings)
    assert column(runs, "run_no", by="reading_id") == [1, 2, 2, 2, 3, 4, 5, 6, 6]
    episodes = rows(
        breaches.breach_episodes(readings), "episode_no", "duration_us", "peak_volume"
    )
    assert episodes == [(1, 3 * SECOND, 1023), (2, 0, 1005), (3, 2 * SECOND, 1003)]
    summary = breaches.breach_summary(readings)
    assert rows(summary) == [("room", 9, 3, 5 * SECOND, 10 * SECOND, 50.0)]


@pytest.mark.parametrize(
    "series, expected",
    [
        ([], (0, 0, 0, 0, 0.0)),
        ([(0, 1001)], (1, 1, 0, 0, 0.0)),
        ([(0, 1001), (1, None), (2, 1001)], (3, 2, 0, 2 * SECOND, 0.0)),
        ([(DAY, 1001), (0, 1001)], (2, 1, DAY * SECOND, DAY * SECOND, 100.0)),
    ],
)
def test_pooled_summary(spark, series, expected):
    assert rows(breaches.breach_summary(volumes(spark, series), keys=())) == [expected]


def test_interval_of_exactly_one_minute_is_not_a_gap(spark):
    readings = volumes(spark, [(0, 1001), (60, 1001), (120.000001, 1001), (200, None)])
    gaps = rows(breaches.find_recording_gaps(readings), "gap_us", "inside_breach")
    assert gaps == [(60 * SECOND + 1, True), (80 * SECOND - 1, False)]


def test_report_bounds_are_inclusive_and_fall_back_to_last_day_if_invalid(
    spark, tmp_path
):
    store = write_volume_series(
        spark, tmp_path / "store", [(0, 1), (5, 1), (6, 1), (DAY + 5, 1), (DAY + 6, 1)]
    )

    def count_readings(start, end):
        return (
            run_noise_report(spark, store, start, end, now=at(DAY + 5)).first().readings
        )

    assert count_readings("2025-04-14 00:00:00", at(5)) == 2
    assert count_readings("2025-04-14 00:00:00", "soon") == 3
    assert count_readings(None, None) == 3


def test_missing_store_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        run_noise_report(spark, str(tmp_path / "nowhere"), None, None, at())


def test_export_is_sorted_across_files(spark, tmp_path):
    series = [
        (second * 7 % 40 + 0.000001, None if second else 5) for second in range(40)
    ]
    store = write_volume_series(spark, tmp_path / "store", series)
    run_range_export(spark, store, at(0), at(99), str(tmp_path))
    run_range_export(spark, store, at(0), at(30), str(tmp_path))
    files = sorted((tmp_path / "readings.csv").glob("*.csv"))
    lines = [line for file in files for line in file.read_text().splitlines()[1:]]
    assert len(files) > 1
    assert [int(line.rpartition(",")[2]) for line in lines] == list(range(1, 31))
    assert lines[1] == "23,room,2025-04-14T00:00:01.000001,,2"


def test_breach_splits_at_midnight_and_rerun_overwrites_only_its_day(spark, tmp_path):
    seconds = [-3, -1, 0, 4]
    output_dir = str(tmp_path / "daily")
    loud_store = write_volume_series(
        spark, tmp_path / "loud", [(second, 1001) for second in seconds]
    )
    quiet_store = write_volume_series(
        spark, tmp_path / "quiet", [(second, 24) for second in seconds]
    )
    full_run = run_daily_breaches(spark, loud_store, output_dir)
    assert column(full_run, "longest_us", by="reading_date") == [2 * SECOND, 4 * SECOND]
    rerun = run_daily_breaches(spark, quiet_store, output_dir, day=date(2025, 4, 13))
    assert column(rerun, "longest_us", by="reading_date") == [0, 4 * SECOND]
    empty_store = write_volume_series(spark, tmp_path / "empty", [])
    rerun = run_daily_breaches(spark, empty_store, output_dir, day=date(2025, 4, 13))
    assert column(rerun, "longest_us", by="reading_date") == [4 * SECOND]
