"""Live views match the batch result regardless of batch boundaries, restarts and replays."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from tallyflow.operators.time_ranges import filter_last_hours
from tallyflow.operators.traffic import TrafficAnalysis
from tallyflow.queries import live_sql, ratings_sql, text_sql
from tallyflow.session import BATCH_ROWS_PER_TASK, get_parallelism
from tallyflow.sources.results import ResultTable
from tallyflow.sources.tables import read_table
from tallyflow.sources.topics import FolderTopic
from tallyflow.streaming.aggregates import (
    MessageCounts,
    MinuteLevels,
    MovieMeans,
    WordCounts,
)
from tallyflow.streaming.buffers import NoiseMonitor, TrafficMonitor, WideTrafficMonitor
from tallyflow.streaming.correlation import LiveCorrelation
from tallyflow.streaming.episodes import BreachLog
from tallyflow.streaming.refresh import SECTIONS, RefreshedTrafficReport
from tallyflow.streaming.runner import AVAILABLE_NOW, await_queries
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.support import (
    FileFeed,
    assert_rows_equal,
    at,
    delete_last_commit,
    make_message_records,
    make_reading_records,
    rows,
    run_sql,
    settings,
)

TABLES = generate_edge_case_tables(seed=1)


@pytest.fixture(scope="module")
def whole_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("whole"), TABLES)


def run_with_batch_replay(feed, records, view, start_query):
    """Deliver ``records`` in three batches, replaying the second after a simulated crash."""
    batch_size = len(records) // 3
    feed.add(records[:batch_size])
    feed.add(records[batch_size : 2 * batch_size])
    await_queries(start_query())
    delete_last_commit(view.checkpoint)
    feed.add(records[2 * batch_size :])
    await_queries(start_query())


def assert_view_matches_sql(df, data_dir, sql):
    expected = run_sql(data_dir, sql).to_pydict()
    assert_rows_equal(rows(df, *expected), zip(*expected.values()))


@pytest.mark.parametrize(
    "view_type, dataset, sql",
    [
        (NoiseMonitor, "volume_messages", live_sql.NOISE_LIVE_MONITOR),
        (TrafficMonitor, "sensor_messages", live_sql.TRAFFIC_LIVE_SUMMARY),
        (WideTrafficMonitor, "sensor_messages", live_sql.TRAFFIC_LIVE_WIDE),
        (MinuteLevels, "sensor_readings", live_sql.LIVE_MINUTE_LEVELS),
        (LiveCorrelation, "sensor_readings", live_sql.LIVE_SENSOR_CORRELATION),
        (RefreshedTrafficReport, "sensor_readings", live_sql.TRAFFIC_REPORT_REFRESH),
        (WordCounts, "film_quotes", text_sql.LIVE_WORD_COUNTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_view_matches_sql_after_unordered_replay(
    spark, whole_dir, tmp_path, view_type, dataset, sql
):
    feed = FileFeed(tmp_path / "in", dataset)
    view = view_type(spark, str(tmp_path / "view"))
    source = feed.topic if dataset.endswith("messages") else feed.stream(spark)
    records = random.Random(0).sample(TABLES[dataset], len(TABLES[dataset]))
    run_with_batch_replay(
        feed, records, view, lambda: view.start(source, AVAILABLE_NOW)
    )
    assert_view_matches_sql(
        view.read().withColumnRenamed("texts", "quotes"), whole_dir, sql
    )


def test_movie_means_match_sql_after_batch_replay(spark, whole_dir, tmp_path):
    feed = FileFeed(tmp_path / "in", "movie_ratings")
    view = MovieMeans(spark, str(tmp_path / "view"))
    movies, tags = (
        read_table(spark, whole_dir, name) for name in ("movies", "movie_tags")
    )
    inputs = (feed.stream(spark), movies, tags)
    run_with_batch_replay(
        feed, TABLES["movie_ratings"], view, lambda: view.start(*inputs, AVAILABLE_NOW)
    )
    assert_view_matches_sql(view.read(), whole_dir, ratings_sql.LIVE_MOVIE_MEANS)


def test_breach_log_matches_sql_after_batch_replay(
    spark, whole_dir, tmp_path, tiny_slices
):
    feed = FileFeed(tmp_path / "in")
    view = BreachLog(spark, str(tmp_path / "view"))
    by_arrival = sorted(TABLES["volume_messages"], key=lambda m: (m[4], m[1], m[2]))
    run_with_batch_replay(
        feed, by_arrival, view, lambda: view.start(feed.topic, AVAILABLE_NOW)
    )
    assert_view_matches_sql(view.read(), whole_dir, live_sql.LIVE_BREACH_EPISODES)


def test_open_breach_survives_restarts_and_is_logged_when_it_ends(spark, tmp_path):
    feed = FileFeed(tmp_path / "in", partitions=1)
    log = BreachLog(spark, str(tmp_path / "view"))

    def send_and_read(*payloads):
        feed.send(payloads)
        await_queries(log.start(feed.topic, AVAILABLE_NOW))
        return rows(log.read(), "episode_no", "readings", "peak_volume", "is_open")

    assert send_and_read(24, 1020) == [(1, 1, 1020, True)]
    assert send_and_read("7.9") == [(1, 1, 1020, True)]
    assert send_and_read(1001, 1000, 1005) == [(1, 2, 1020, False), (2, 1, 1005, True)]
    assert rows(log.ended.read(spark), "started_at", "ended_at") == [(at(1), at(3))]


def test_messages_are_buffered_until_all_partitions_catch_up(spark, tmp_path):
    feed = FileFeed(tmp_path / "in", partitions=2)
    log = BreachLog(spark, str(tmp_path / "view"))

    def send_and_read(partition, volumes):
        feed.add(
            [
                ("volumes", partition, s, "room", at(s), b"%d" % v)
                for s, v in volumes.items()
            ]
        )
        await_queries(log.start(feed.topic, AVAILABLE_NOW))
        return rows(log.read(), "episode_no", "readings", "is_open")

    assert send_and_read(0, {0: 1010, 2: 1010}) == [(1, 2, True)]
    assert send_and_read(1, {1: 24}) == [(1, 1, False), (2, 1, True)]
    assert rows(log.ended.read(spark), "episode_no") == [(1,)]


def test_unordered_backlog_is_processed_incrementally(
    spark, whole_dir, tmp_path, monkeypatch
):
    feed = FileFeed(tmp_path / "in")
    log = BreachLog(spark, str(tmp_path / "view"))
    for start in range(4):
        feed.add(TABLES["volume_messages"][start::4])
    original_settle = log._settle

    def fail_on_second_step(*args):
        assert log.table.version() is None
        original_settle(*args)

    with settings(spark, {BATCH_ROWS_PER_TASK.key: 450 // get_parallelism(spark)}):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(log, "_settle", fail_on_second_step)
            await_queries(log.start(feed.topic, AVAILABLE_NOW))
        await_queries(log.start(feed.topic, AVAILABLE_NOW))
    assert log.table.version() == 2
    assert_view_matches_sql(log.read(), whole_dir, live_sql.LIVE_BREACH_EPISODES)


def test_noise_metrics_cover_only_the_buffer_and_refresh_while_running(spark, tmp_path):
    feed = FileFeed(tmp_path / "in")
    monitor = NoiseMonitor(spark, str(tmp_path / "view"), size=3)
    query = monitor.start(feed.topic, "50 milliseconds")
    try:
        feed.send([1001, 1002, "oops"])
        query.processAllAvailable()
        assert rows(monitor.read()) == [("board", 2, 1, 1_000_000, 100.0)]
        feed.send([24, 25])
        query.processAllAvailable()
        assert rows(monitor.read()) == [("board", 3, 1, 0, 0.0)]
        assert rows(monitor.buffers(), "place", "volume") == [
            (1, 1002),
            (2, 24),
            (3, 25),
        ]
        assert rows(monitor.quarantine.read(spark), "payload", "reason") == [
            (b"oops", "bad_value")
        ]
    finally:
        query.stop()


def test_value_is_forward_filled_after_its_message_is_evicted(spark, tmp_path):
    feed = FileFeed(tmp_path / "in")
    view = WideTrafficMonitor(spark, str(tmp_path / "view"))
    feed.send([{"distance": 12}, *({"type": "SOUND", "value": i} for i in range(70))])
    feed.send([{"type": "LIGHT"}] * 70)
    await_queries(view.start(feed.topic, AVAILABLE_NOW))
    actual = rows(view.read(), "message_no", "sound_level", "distance")
    assert actual == [(message_no, 69.0, 12.0) for message_no in range(82, 142)]


def test_start_latest_skips_backlog_but_not_messages_sent_during_downtime(
    spark, tmp_path
):
    feed = FileFeed(tmp_path / "in")
    counts = MessageCounts(spark, str(tmp_path / "view"))
    for expected in ([], [(2, at(2))], [(4, at(2))]):
        feed.send([{"type": "SOUND", "value": 1}] * 2)
        await_queries(counts.start(feed.topic, AVAILABLE_NOW, start="latest"))
        assert rows(counts.read(), "message_count", "first_logged_at") == expected


def test_start_latest_uses_offsets_not_file_names(spark, tmp_path):
    (tmp_path / "in").mkdir()
    topic = FolderTopic(str(tmp_path / "in"), "sensors")
    counts = MessageCounts(spark, str(tmp_path / "view"))
    for day in (1, 2):
        messages = make_message_records(
            [{"type": "SOUND", "value": 1}] * 3, first_offset=3 * day
        )
        FileFeed(tmp_path / "in" / f"day={day}").add(messages)
        await_queries(counts.start(topic, AVAILABLE_NOW, start="latest"))
    assert rows(counts.read(), "message_count", "first_logged_at") == [(3, at(6))]


def test_new_settings_apply_atomically_to_stored_data(spark, tmp_path, monkeypatch):
    feed = FileFeed(tmp_path / "in", "sensor_readings")
    view_dir = str(tmp_path / "view")
    feed.add(
        make_reading_records([("SOUND", 40, 0), ("SOUND", 60, 0), ("SOUND", 80, -7000)])
    )

    def restart(hours, floor):
        report = RefreshedTrafficReport(spark, view_dir, hours, floor)
        await_queries(report.start(feed.stream(spark), AVAILABLE_NOW))
        return report

    def fail_before_last_write(table, *args):
        if table.path.endswith("settings"):
            raise InterruptedError
        original_replace(table, *args)

    report = restart(1, 50)
    original_replace = ResultTable.replace
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ResultTable, "replace", fail_before_last_write)
        restart(1, 0)
    assert rows(report.read(), "readings", "mean_value") == [(1, 60.0)]
    restart(2, 55)
    assert rows(report.settings(), "hours", "floor") == [(2.0, 55.0)]
    assert rows(report.read(), "readings", "mean_value") == [(2, 70.0)]
    assert rows(report.read("band_shares"), "low_pct", "medium_pct") == [(50.0, 50.0)]


def test_inactive_device_is_dropped_from_all_report_sections(spark, tmp_path):
    feed = FileFeed(tmp_path / "in", "sensor_readings")
    report = RefreshedTrafficReport(spark, str(tmp_path / "view"), hours=1)
    feed.add(make_reading_records([("SOUND", 60, 0)], "early"))
    feed.add(make_reading_records([("SOUND", 60, 1)], "late", first_offset=3601))
    await_queries(report.start(feed.stream(spark), AVAILABLE_NOW))
    for section in SECTIONS:
        assert rows(report.read(section), "device_id", "as_of") == [("late", at(3601))]
    assert report.store.read(spark).count() == 2


def test_sliding_report_matches_batch_analysis_in_all_sections(spark, tmp_path):
    rng = random.Random(6)
    feed = FileFeed(tmp_path / "in", "sensor_readings")
    report = RefreshedTrafficReport(spark, str(tmp_path / "view"), hours=5, floor=0)
    feed.add([])
    # Map each batch's arrival time to its event times, in minutes. Some events arrive late.
    batches = {-30: range(-400, 200, 20), 20: [-280, -100, 20], 70: [-300, 60]}
    for arrival_minute, event_minutes in batches.items():
        entries = [
            (
                rng.choice(["SOUND", "DISTANCE"]),
                rng.choice([None, *range(-9, 99, 9)]),
                60 * minute,
            )
            for minute in [*event_minutes] * 8
        ]
        feed.add(
            [
                (*record[:-1], at(minutes=arrival_minute))
                for record in make_reading_records(entries)
            ]
        )
    await_queries(report.start(feed.stream(spark), AVAILABLE_NOW))

    recent_df = filter_last_hours(
        spark.read.parquet(str(feed.folder)), at(minutes=70), hours=5
    )
    expected = TrafficAnalysis.of(recent_df, floor=0)
    for name, section in SECTIONS.items():
        assert_rows_equal(
            report.read(name).drop("as_of").collect(), section(expected).collect()
        )


def test_reconfigured_report_matches_batch_analysis_with_nulls_and_duplicates(
    spark, tmp_path
):
    rng = random.Random(7)
    feed = FileFeed(tmp_path / "in", "sensor_readings")
    for received_at in (at(-10), at()):
        records = [
            (
                "sensors",
                0,
                0,
                device,
                sensor_type,
                rng.choice([None, *range(9, 99, 9)]),
                event_ts,
                received_at,
            )
            for device in ("kerb", None)
            for sensor_type in ("SOUND", "DISTANCE", None)
            for event_ts in (
                None,
                *(at(minutes=minute) for minute in range(-200, 20, 2)),
            )
        ]
        feed.add(records + records[::7])
    report = RefreshedTrafficReport(spark, str(tmp_path / "view"), hours=1.05)
    await_queries(report.start(feed.stream(spark), AVAILABLE_NOW))

    # The lookback window grows, shrinks and stays the same, starting mid-bucket or on a boundary.
    for hours, floor in ((2.55, 30), (1, 70), (1, 0)):
        report.retune(hours, floor)
        recent_df = filter_last_hours(spark.read.parquet(str(feed.folder)), at(), hours)
        expected = TrafficAnalysis.of(recent_df, floor)
        for name, section in SECTIONS.items():
            assert_rows_equal(
                report.read(name).drop("as_of").collect(), section(expected).collect()
            )


def test_report_includes_far_future_readings(spark, tmp_path):
    feed = FileFeed(tmp_path / "in", "sensor_readings")
    feed.add(make_reading_records([("SOUND", 60, 0)]))
    current_df = spark.read.parquet(str(feed.folder))
    future_df = current_df.withColumn(
        "event_ts", expr("event_ts + INTERVAL 9000 YEARS")
    )
    combined_feed = FileFeed(tmp_path / "both", "sensor_readings")
    current_df.union(future_df).coalesce(1).write.parquet(
        str(combined_feed.folder), mode="append"
    )
    report = RefreshedTrafficReport(spark, str(tmp_path / "view"))
    await_queries(report.start(combined_feed.stream(spark), AVAILABLE_NOW))
    assert rows(report.read(), "readings") == [(2,)]
    report.retune(hours=1, floor=0)
    assert rows(report.read(), "readings") == [(2,)]
