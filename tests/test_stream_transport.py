"""Producers and writers deliver each record exactly once across restarts and replayed batches.

The corrupted lines and payloads are synthetic test data.
"""

import pytest
from pyspark.errors import StreamingQueryException

from tallyflow.plans.noise_history import run_noise_report
from tallyflow.plans.store_upkeep import catch_up, compact
from tallyflow.plans.systems import run_noise_pipeline, run_traffic_pipeline
from tallyflow.sources.stores import create_quarantine_store, sensor_store
from tallyflow.sources.topics import FolderTopic
from tallyflow.streaming.fan_out import TrafficFanOut
from tallyflow.streaming.runner import AVAILABLE_NOW, for_each_batch, await_queries
from tallyflow.streaming.writers import split_rejects, store_readings
from tests.support import (
    FileFeed,
    at,
    column,
    delete_last_commit,
    make_reading_records,
    rows,
    table,
)


def sound(value, **extra_fields):
    return {"type": "SOUND", "value": value, **extra_fields}


@pytest.fixture
def feed(tmp_path):
    return FileFeed(tmp_path / "topic")


@pytest.fixture
def paths(tmp_path):
    return [str(tmp_path / name) for name in ("table", "quarantine", "checkpoint")]


def test_traffic_writer_resumes_and_partitions_by_event_date(
    spark, feed, paths, tmp_path
):
    feed.send([sound(1, ts="2024-01-01T00:00:00"), "{cut"])
    feed.send([sound(2), b"\xff"])
    await_queries(store_readings(spark, feed.topic, *paths, AVAILABLE_NOW))
    delete_last_commit(paths[2])
    feed.send([sound(2)])
    await_queries(store_readings(spark, feed.topic, *paths, AVAILABLE_NOW))

    assert rows(sensor_store(paths[0]).read(spark), "kafka_offset") == [
        (0,),
        (2,),
        (4,),
    ]
    rejects = rows(create_quarantine_store(paths[1]).read(spark), "payload", "reason")
    assert rejects == [(b"{cut", "not_object"), (b"\xff", "bad_encoding")]
    partitions = sorted(
        folder.name for folder in (tmp_path / "table").glob("event_date=*")
    )
    assert partitions == ["event_date=2024-01-01", "event_date=2025-04-14"]


def test_two_writers_can_share_a_table(spark, feed, paths):
    feed.send(['{"type": "A",  "value": 1}'])
    for name in ("one", "two"):
        await_queries(
            split_rejects(
                spark, feed.topic, *paths[:2], f"{paths[2]}/{name}", AVAILABLE_NOW
            )
        )
    assert (
        rows(spark.read.parquet(paths[0]), "payload")
        == [(b'{"type": "A",  "value": 1}',)] * 2
    )


def test_noise_pipeline_resumes_at_every_stage(spark, tmp_path):
    lines = FileFeed(tmp_path / "lines", "serial_lines")
    folder = tmp_path / "system"
    topic = FolderTopic(str(tmp_path / "volumes"), "volumes")

    def ingest_lines(start, raw_lines):
        lines.add(
            [(i, "room", "noise", at(i), raw) for i, raw in enumerate(raw_lines, start)]
        )
        summary = run_noise_pipeline(lines.stream(spark), topic, str(folder))
        return rows(summary, "readings", "breach_us")

    assert ingest_lines(0, [b"1001\r\n", b"\xff", b"warming up", b"1001.5\r\n"]) == [
        (2, 3_000_000)
    ]
    for stage in ("producer/topic", "producer/quarantine", "writer"):
        delete_last_commit(folder / "checkpoints" / stage)
    assert ingest_lines(4, [b"1023", b"24"]) == [(4, 4_000_000)]

    assert topic.read(spark).count() == 5
    assert rows(spark.read.parquet(f"{folder}/rejected_lines"), "raw_line") == [
        (b"\xff",)
    ]
    assert rows(spark.read.parquet(f"{folder}/rejected_messages"), "payload") == [
        (b"warming up",)
    ]
    assert (
        run_noise_report(spark, f"{folder}/readings", at(3), at(9), at())
        .first()
        .readings
        == 3
    )


def test_traffic_pipeline_resumes_at_every_stage(spark, tmp_path):
    samples = FileFeed(tmp_path / "samples", "board_samples")
    folder = tmp_path / "system"
    topic = FolderTopic(str(tmp_path / "sensors"), "sensors")
    samples.add([(1, "kerb", at(1), 1000, 60), (2, "kerb", at(2), 0, 10)])
    run_traffic_pipeline(samples.stream(spark), topic, str(folder))
    for stage in ("producer", "writer"):
        delete_last_commit(folder / "checkpoints" / stage)
    samples.add([(2**63 - 1, "kerb", at(3), 59, None)])
    summary = run_traffic_pipeline(samples.stream(spark), topic, str(folder))
    metrics = rows(summary, "sensor_type", "stored_rows", "readings", "mean_value")
    assert metrics == [("DISTANCE", 2, 2, 9.0), ("SOUND", 2, 1, 60.0)]


def test_consumer_continues_while_the_other_is_stopped(spark, feed, tmp_path):
    consumers = TrafficFanOut(spark, feed.topic, str(tmp_path / "out"))
    feed.send([sound(1), {"type": "LIGHT", "value": 10}])
    queries = consumers.start("50 milliseconds")
    try:
        queries["live"].processAllAvailable()
        queries["live"].stop()
        feed.send([{"sensor": "SOUND", "value": 100}, sound(2)])
        queries["store"].processAllAvailable()
    finally:
        for query in queries.values():
            query.stop()
    assert rows(consumers.progress()) == [
        ("live", 0, 1, 1, 1.0, 1),
        ("store", 0, 3, 1, 13.0, 3),
    ]
    await_queries(*consumers.start(AVAILABLE_NOW, ["live"]).values())
    assert rows(consumers.progress()) == [
        ("live", 0, 3, 1, 103.0, 3),
        ("store", 0, 3, 1, 13.0, 3),
    ]
    assert rows(consumers.live.read()) == [("board", "SOUND", 2.0, at(3))]


def test_query_failure_stops_other_awaited_queries(spark, feed, tmp_path):
    def start_query(name, batch_handler):
        checkpoint = str(tmp_path / name)
        messages = feed.topic.subscribe(spark, checkpoint, "earliest")
        return for_each_batch(messages, batch_handler, checkpoint, "50 milliseconds")

    feed.send(["1"])
    healthy_query = start_query("healthy", lambda batch, batch_id: None)
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        await_queries(
            healthy_query, start_query("failing", lambda batch, batch_id: 1 / batch_id)
        )
    assert not healthy_query.isActive


def test_catch_up_backfills_idempotently_and_compaction_deduplicates(
    spark, feed, paths, tmp_path
):
    store = sensor_store(paths[0])
    existing_df = table(
        spark,
        "sensor_readings",
        make_reading_records([("SOUND", 7, 0)], first_offset=2),
    )
    for batch_id in ("first", "again"):
        store.append(existing_df, batch_id)
    feed.send([sound(0), "junk", sound(2), sound(3)])

    for expected_added in ([True, False, False, True], [False] * 4):
        backfilled_df = catch_up(spark, feed.topic, *paths[:2])
        assert column(backfilled_df, "added", by="kafka_offset") == expected_added
        assert column(backfilled_df, "value", by="kafka_offset") == [0.0, 7.0, 7.0, 3.0]
        assert create_quarantine_store(paths[1]).read(spark).count() == 1
        compacted_df = compact(spark, store.path, str(tmp_path))
        assert rows(compacted_df, "kafka_offset", "copies") == [(0, 1), (2, 2), (3, 1)]
    assert (tmp_path / "compacted" / "event_date=2025-04-14").is_dir()
