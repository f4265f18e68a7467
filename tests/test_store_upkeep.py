"""Compaction preserves store contents, and history jobs read stores from the given path."""

import shutil
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tallyflow.plans.noise_history import (
    run_daily_breaches,
    run_noise_report,
    run_range_export,
)
from tallyflow.plans.store_upkeep import compact_small_files
from tallyflow.plans.traffic_history import run_traffic_report
from tallyflow.sources.history import read_time_range
from tallyflow.sources.results import ResultTable
from tallyflow.sources.stores import DatePartition, sensor_store, volume_store
from tallyflow.streaming.runner import AVAILABLE_NOW, await_queries
from tallyflow.streaming.writers import store_readings, store_volumes
from tests.support import FileFeed, at, delete_last_commit, rows, table

FIRST, SECOND, THIRD = (at(days=day).date() for day in range(3))
MESSAGE_KEYS = ["kafka_partition", "kafka_offset"]


@pytest.fixture
def paths(tmp_path):
    return [str(tmp_path / name) for name in ("table", "quarantine", "checkpoint")]


def append_to_days(spark, store, batch_id, days):
    records = [
        (batch_id, day, "room", at(days=day), v) for day in days for v in (None, 24, 24)
    ]
    store.append(table(spark, store.schema, records).coalesce(1), batch_id)


def test_compacts_only_closed_partitions_with_new_batches(spark, paths, monkeypatch):
    store = volume_store(paths[0])
    original_commit = DatePartition.commit
    for batch_id in range(3):
        append_to_days(spark, store, batch_id, days=range(3))
    expected = rows(store.scan(spark))

    def fail_on_second_date(partition, session):
        if partition.date == SECOND:
            raise InterruptedError
        original_commit(partition, session)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(DatePartition, "commit", fail_on_second_date)
        compact_small_files(spark, store, THIRD)
    assert rows(store.scan(spark)) == expected
    assert rows(compact_small_files(spark, store, THIRD)) == [(SECOND, 9, 3, 9, 1)]
    assert rows(compact_small_files(spark, store, THIRD)) == []
    assert (
        rows(store.scan(spark)) == expected
        and len(store.scan(spark).inputFiles()) == 1 + 1 + 3
    )

    append_to_days(spark, store, 3, days=[0])
    expected = rows(store.scan(spark))
    assert rows(compact_small_files(spark, store, THIRD)) == [(FIRST, 12, 2, 12, 1)]
    assert len(store.superseded(spark)) == 4 + 1 + 3
    for folder in store.superseded(spark):
        shutil.rmtree(folder)
    assert rows(store.scan(spark)) == expected


@pytest.mark.parametrize(
    "writer, store_at, payload",
    [
        (store_volumes, volume_store, "7"),
        (store_readings, sensor_store, {"type": "A", "value": 7}),
    ],
)
def test_writer_replays_and_resumes_after_compaction(
    spark, tmp_path, paths, writer, store_at, payload
):
    feed = FileFeed(tmp_path / "topic")
    store = store_at(paths[0])
    feed.send([payload])
    await_queries(writer(spark, feed.topic, *paths, AVAILABLE_NOW))
    assert compact_small_files(spark, store, date(2030, 1, 1)).count() == 1
    delete_last_commit(paths[2])
    feed.send([payload])
    await_queries(writer(spark, feed.topic, *paths, AVAILABLE_NOW))
    assert rows(store.read(spark), "kafka_offset") == [(0,), (1,)]


def test_read_time_range_lists_only_matching_partitions(spark, paths):
    append_to_days(spark, volume_store(paths[0]), 0, days=range(3))
    readings = read_time_range(
        spark, paths[0], volume_store, at(days=1), at(days=1, hours=9)
    )
    assert [str(SECOND) in file for file in readings.inputFiles()] == [True]


def test_empty_store_returns_empty_reports_and_missing_store_raises(
    spark, paths, tmp_path
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_noise_report(spark, paths[0], None, None, at())
    feed = FileFeed(tmp_path / "topic")
    output = str(tmp_path / "out")
    feed.send(["warming up"])
    await_queries(store_volumes(spark, feed.topic, *paths, AVAILABLE_NOW))
    assert rows(run_noise_report(spark, paths[0], None, None, at())) == []
    assert rows(run_range_export(spark, paths[0], at(), at(9), output)) == []
    assert rows(run_daily_breaches(spark, paths[0], f"{output}/daily")) == []
    assert rows(run_traffic_report(spark, paths[0], output, at())["summary"]) == []


def test_stale_versions_from_previous_runs_are_listed_as_superseded(spark, tmp_path):
    for run in range(8):
        ResultTable(spark, str(tmp_path), ["id"]).upsert(spark.range(run, run + 1), run)
    result = ResultTable(spark, str(tmp_path), ["id"], retained=2)
    for folder in result.superseded():
        shutil.rmtree(folder)
    assert len(list(tmp_path.iterdir())) == 4
    assert [result.read(version).count() for version in (5, 6, 7)] == [6, 7, 8]
