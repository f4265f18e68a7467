import random
import statistics

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tallyflow.operators import correlation, history, traffic
from tallyflow.operators.time_ranges import filter_last_hours
from tallyflow.plans.traffic_history import run_traffic_report
from tests.support import (
    assert_rows_equal,
    at,
    column,
    make_reading_records,
    readings,
    rows,
    settings,
    table,
)


def make_sensor_readings(spark, sensor_type, values):
    return readings(spark, [(sensor_type, value, 0) for value in values])


def test_statistics_and_intensity_bands(spark):
    sound = make_sensor_readings(spark, "SOUND", [49, 50, 69, 70, 84, 85, 86, None])
    stddev = statistics.stdev([50, 69, 70, 84, 85, 86])
    expected = [("kerb", "SOUND", 6, 74.0, 77.0, stddev, 50.0, 86.0)]
    assert_rows_equal(
        traffic.build_sensor_distribution(sound).describe().collect(), expected
    )
    assert_rows_equal(
        traffic.compute_intensity_shares(sound).collect(), [("kerb", 6, *[100 / 3] * 3)]
    )


def test_zero_floor_filters_bands_but_not_statistics(spark):
    summary = traffic.TrafficAnalysis.of(
        make_sensor_readings(spark, "SOUND", [-1, 90, None]), floor=0
    ).summary()
    metrics = rows(
        summary, "sound_count", "sound_min", "high_pct", "distance_count", "far_pct"
    )
    assert metrics == [(3, -1.0, 100.0, 0, None)]


@pytest.mark.parametrize(
    "values, expected",
    [([7], (1, 7.0, 7.0, None, 7.0, 7.0)), ([None], (1, None, None, None, None, None))],
)
def test_undefined_statistics_are_null(spark, values, expected):
    stats_df = traffic.build_sensor_distribution(
        make_sensor_readings(spark, "DISTANCE", values), keys=()
    ).describe()
    assert rows(stats_df) == [("DISTANCE", *expected)]


@pytest.mark.parametrize("count", [500, 501])
def test_statistics_of_many_large_distinct_values(spark, tiny_slices, count):
    values = [1e9 + random.Random(i).random() * 1000 for i in range(count)]
    distribution = traffic.build_sensor_distribution(
        make_sensor_readings(spark, "DISTANCE", values), keys=()
    )
    stat_funcs = (len, statistics.mean, statistics.median, statistics.stdev, min, max)
    expected_stats = (func(values) for func in stat_funcs)
    assert distribution.series.cuts > 1
    assert_rows_equal(
        distribution.describe().collect(), [("DISTANCE", *expected_stats)]
    )


def test_proximity_band_upper_bounds_are_inclusive(spark):
    distances = make_sensor_readings(spark, "DISTANCE", [10, 11, 30, 31, None])
    assert rows(traffic.compute_proximity_shares(distances)) == [
        ("kerb", 5, 20.0, 40.0, 20.0)
    ]


def test_tied_hours_resolve_to_the_earliest(spark):
    means = {9: 80, 7: 80, 22: 55, 3: 55}
    sound = readings(
        spark, [("SOUND", value, 3600 * hour) for hour, value in means.items()]
    )
    hours = traffic.find_peak_and_quiet_hours(traffic.hourly_profile(sound))
    assert rows(hours) == [("kerb", 7, 80.0, 3, 55.0)]


@pytest.mark.parametrize(
    "values, bins",
    [([0, 1, 15, 29, 30], [(1, 1), (2, 1), (16, 1), (30, 2)]), ([4, 4], [(1, 2)])],
)
def test_histogram_bins(spark, values, bins):
    histogram = traffic.build_sensor_distribution(
        make_sensor_readings(spark, "DISTANCE", values)
    ).histogram()
    assert rows(histogram, "bin_no", "readings") == bins


def test_approx_quantiles_have_rank_error_within_half_a_percent(spark):
    rng = random.Random(2)
    values = {
        "many": [rng.expovariate(0.01) for _ in range(60_000)],
        "few": [3.0, -1.0, 3.0],
    }
    records = [
        record
        for device, samples in values.items()
        for record in make_reading_records(
            [("DISTANCE", v, 0) for v in [None, *samples]], device
        )
    ]
    values[None] = values["many"] + values["few"]
    estimates = traffic.approx_quantiles(
        table(spark, "sensor_readings", records)
    ).collect()
    assert len(estimates) == len(values)
    for row in estimates:
        assert row.readings == len(values[row.device_id])
        for prob, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            samples = values[row.device_id]
            low, high = np.quantile(
                samples, [prob - 0.005, prob + 0.005], method="inverted_cdf"
            )
            assert low <= estimate <= high and estimate in samples


def test_align_sensors_joins_only_within_the_same_time_bucket(spark):
    same_second = [("SOUND", 1, 5.1), ("SOUND", None, 5.2), *[("DISTANCE", 3, 5.9)] * 3]
    adjacent_seconds = [("SOUND", 8, 0.999), ("DISTANCE", 9, 1.001)]
    input_df = readings(spark, same_second + adjacent_seconds)
    assert rows(correlation.align_sensors(input_df), "bucket_start") == [(at(5),)] * 6
    assert correlation.align_sensors(input_df, "1 minute").count() == 12


def test_align_nearest_breaks_ties_with_the_earlier_reading(spark, tiny_slices):
    distances = [
        ("DISTANCE", 1, 0),
        ("DISTANCE", 2, 0),
        ("DISTANCE", 3, 2),
        ("DISTANCE", None, 4),
    ]
    sounds = [("SOUND", 60, second) for second in (-1.000001, -1, 0, 1, 1.5, 4)]
    nearest = correlation.align_nearest(readings(spark, distances + sounds))
    assert column(nearest, "distance", by="event_ts") == [
        None,
        1.0,
        1.0,
        1.0,
        3.0,
        None,
    ]


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(i, 100 - i) for i in range(10)], None),
        ([(i, 100 - i) for i in range(11)], -1.0),
        ([(i, 0.1) for i in range(11)], 0.0),
        ([(i, None) for i in range(11)], 0.0),
        ([(1, 1), (2, 2), *[(None, 5)] * 9], 1.0),
    ],
)
def test_correlation_edge_cases(spark, pairs, expected):
    entries = []
    for second, (sound, distance) in enumerate(pairs):
        entries += [("SOUND", sound, second), ("DISTANCE", distance, second)]
    result = correlation.sensor_correlation(readings(spark, entries), fleet=True)
    assert_rows_equal(
        result.collect(), [(None, len(pairs), expected), ("kerb", len(pairs), expected)]
    )


def test_constant_sensor_has_zero_correlation_regardless_of_partitioning(spark):
    rng, records = random.Random(5), []
    for device in range(60):
        seconds = range(400 + device)
        entries = [("DISTANCE", 61 + device, second) for second in seconds]
        entries += [("SOUND", rng.randrange(99), second) for second in seconds]
        records += make_reading_records(entries, f"k{device}")
    input_df = table(spark, "sensor_readings", records)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert (
            rows(correlation.sensor_correlation(input_df), "correlation")
            == [(0.0,)] * 60
        )


def test_correlation_with_many_large_values_per_second(spark):
    rng = random.Random(3)
    seconds = [rng.randrange(30) for _ in range(300)]
    entries = [
        (rng.choice(["SOUND", "DISTANCE"]), 1e9 + s + rng.gauss(0, 9), s)
        for s in seconds
    ]
    input_df = readings(spark, entries)
    sounds, distances = zip(
        *rows(correlation.align_sensors(input_df), "sound", "distance")
    )
    result = correlation.sensor_correlation(input_df).first()
    assert result.pairs == len(sounds)
    assert result.correlation == pytest.approx(
        statistics.correlation(sounds, distances), abs=1e-6
    )


def test_forward_fill_defaults_to_zero_and_fills_across_unknown_types(
    spark, tiny_slices
):
    entries = [
        ("sound", 60, 9),
        ("DISTANCE", None, 8),
        ("LIGHT", 1, 7),
        ("DISTANCE", 12, 6),
    ]
    filled_df = history.forward_fill(readings(spark, entries)).drop(
        "device_id", "event_ts"
    )
    assert rows(filled_df) == [(1, 60, 0), (2, 60, 0), (3, 60, 12)]


@pytest.mark.parametrize("n", [0, 1, 25, 200])
def test_latest_n_rows(spark, tiny_slices, n):
    input_df = readings(spark, [("SOUND", i, i // 3 * 7) for i in range(100)])
    assert (
        column(history.latest_n_rows(input_df, n), "value", by="place")
        == [*range(99, -1, -1)][:n]
    )


def test_filter_last_hours_includes_lower_bound_and_future_rows(spark):
    input_df = readings(
        spark, [("SOUND", 1, -3601), ("SOUND", 2, -3600), ("SOUND", 3, 99)]
    )
    assert rows(filter_last_hours(input_df, at(), 1), "value") == [(2.0,), (3.0,)]


def test_report_job_returns_all_tables(spark, tmp_path):
    store = str(tmp_path / "store")
    output = str(tmp_path / "report")
    entries = [
        ("SOUND", 99, -9000),
        ("SOUND", 60, 0),
        ("DISTANCE", 5, 1),
        ("DISTANCE", 35, 2),
    ]
    with pytest.raises(AnalysisException):
        run_traffic_report(spark, store, output, at())
    readings(spark, entries).write.parquet(store)

    report = run_traffic_report(spark, store, output, at(), hours=1)
    assert rows(report["summary"], "sound_count", "distance_median", "peak_hour") == [
        (1, 20.0, 0)
    ]
    assert rows(report["hourly_profile"]) == [("kerb", 0, 1, 60.0)]
    assert rows(report["histograms"], "bin_no") == [(1,), (1,), (30,)]
    assert rows(report["series"], "point_no", "value") == [
        (1, 5.0),
        (1, 60.0),
        (2, 35.0),
    ]


def test_all_hours_tie_for_constant_sensor(spark):
    input_df = readings(
        spark, [("SOUND", 60.1, 3600 * h) for h in range(7) for _ in range(1 + 3 * h)]
    )
    hours = traffic.find_peak_and_quiet_hours(
        traffic.hourly_profile(input_df, fleet=True)
    )
    assert_rows_equal(
        hours.collect(), [(device, 0, 60.1, 0, 60.1) for device in (None, "kerb")]
    )
    for keys in (["device_id"], []):
        summary = traffic.TrafficAnalysis.of(input_df, keys=keys).summary()
        assert rows(summary, "peak_hour", "quiet_hour") == [(0, 0)]
