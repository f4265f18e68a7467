import pytest

from tallyflow.cli import main
from tallyflow.sources.csv_files import read_csv
from tests.support import FileFeed, at, rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr("tallyflow.cli.build_session", lambda: spark)
    return lambda *args: main([str(arg) for arg in args])


def test_query_result_is_printed_or_written(spark, run, data_dir, tmp_path, capsys):
    run("queries")
    assert "Genres ranked by mean rating." in capsys.readouterr().out
    run("query", "unique_counts", data_dir)
    assert "unique_users" in capsys.readouterr().out
    run("query", "top_movies", data_dir, "--output", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_unknown_query_is_rejected(run, data_dir):
    with pytest.raises(SystemExit):
        run("query", "no_such_query", data_dir)


def test_noise_commands_end_to_end(spark, run, tmp_path, capsys):
    feed = FileFeed(tmp_path / "lines", "serial_lines")
    topic_dir = tmp_path / "volumes"
    feed.add(
        [
            (i, "attic", "noise", at(i), raw)
            for i, raw in enumerate([b"700", b"701", b"24"])
        ]
    )
    run("publish", "noise", feed.folder, topic_dir, tmp_path / "producer")
    run("store", "noise", topic_dir, tmp_path / "writer")
    run(
        "noise-report",
        tmp_path / "writer/readings",
        tmp_path,
        "--now",
        at(9),
        "--threshold",
        500,
    )
    report_df = read_csv(spark, f"{tmp_path}/breaches.csv")
    assert rows(report_df, "breaches", "breach_pct") == [(1, 50.0)]
    run("watch", "noise", topic_dir, tmp_path / "view")
    run("show", "noise", tmp_path / "view")
    assert "attic" in capsys.readouterr().out


def test_traffic_commands_end_to_end(spark, run, tmp_path):
    feed = FileFeed(tmp_path / "lines", "serial_lines")
    topic_dir = tmp_path / "sensors"
    store_dir = tmp_path / "writer" / "readings"
    feed.add([(1, "kerb", "traffic", at(), b"SOUND,90")])
    run("publish", "traffic", feed.folder, topic_dir, tmp_path / "producer")
    run("store", "traffic", topic_dir, store_dir.parent)
    feed.add([(2, "kerb", "traffic", at(), b"DISTANCE,7")])
    run("publish", "traffic", feed.folder, topic_dir, tmp_path / "producer")
    run("catch-up", topic_dir, store_dir.parent)
    run("compact", store_dir, tmp_path)
    run("traffic-report", tmp_path / "compacted", tmp_path, "--now", at(9))
    summary_df = spark.read.parquet(f"{tmp_path}/summary")
    assert rows(summary_df, "sound_mean", "distance_mean") == [(90.0, 7.0)]


def test_fan_out_store_supports_report_refresh_and_file_compaction(
    run, tmp_path, capsys
):
    feed = FileFeed(tmp_path / "sensors")
    store_dir = tmp_path / "out" / "store" / "readings"
    feed.send([{"type": "SOUND", "value": 45}], device="corner")
    run("fan-out", feed.folder, tmp_path / "out")
    run("refresh", store_dir, tmp_path / "report", "--floor", 40, "--once")
    run("show-report", tmp_path / "report")
    assert "corner" in capsys.readouterr().out
    run("merge-files", "traffic", store_dir, "2030-01-01")
    run("superseded", store_dir)
    assert f"{store_dir}/event_date=2025-04-14/batch=" in capsys.readouterr().out
