"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from tallyflow import sensors
from tallyflow.operators.replays import GREATEST_STEP, LEAST_LENGTH
from tallyflow.plans.deliveries import load_delivery, read_delivery
from tallyflow.plans.film_system import FilmTables, run_film_pipeline
from tallyflow.plans.noise_history import run_daily_breaches, run_noise_report
from tallyflow.plans.ratings_report import load_film_csv, run_ratings_report
from tallyflow.plans.store_upkeep import (
    TARGET_FILE_BYTES,
    catch_up,
    compact,
    compact_small_files,
    remove_replays,
)
from tallyflow.plans.text_reports import run_stage_report, run_word_counts
from tallyflow.plans.traffic_history import run_traffic_report
from tallyflow.queries.catalog import get_all_queries
from tallyflow.session import build_session
from tallyflow.sources.corpus import read_corpus
from tallyflow.sources.csv_files import write_csv
from tallyflow.sources.database import DatabaseTable
from tallyflow.sources.history import ReadingsSource
from tallyflow.sources.results import ResultTable
from tallyflow.sources.stores import sensor_store, volume_store
from tallyflow.sources.tables import SCHEMAS, stream_parquet
from tallyflow.sources.topics import FolderTopic, KafkaTopic, Topic
from tallyflow.streaming.buffers import NoiseMonitor, TrafficMonitor, WideTrafficMonitor
from tallyflow.streaming.episodes import BreachLog
from tallyflow.streaming.fan_out import TrafficFanOut
from tallyflow.streaming.producers import publish_sensors, publish_volumes
from tallyflow.streaming.refresh import REFRESH_PERIOD, SECTIONS, RefreshedTrafficReport
from tallyflow.streaming.runner import AVAILABLE_NOW, await_queries
from tallyflow.streaming.writers import store_readings, store_volumes

_WRITERS = {"noise": store_volumes, "traffic": store_readings}
_STORES = {"noise": volume_store, "traffic": sensor_store}
_VIEWS = {
    "noise": NoiseMonitor,
    "breaches": BreachLog,
    "traffic": TrafficMonitor,
    "traffic-wide": WideTrafficMonitor,
}


def _list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the built-in queries."""
    for name, query in get_all_queries().items():
        print(f"{name:<26}{query.__doc__.splitlines()[0]}")


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query against a data folder."""
    result_df = get_all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _ratings_report(spark: SparkSession, args: Namespace) -> None:
    """Generate five CSV reports from the four film CSV files."""
    run_ratings_report(spark, args.input, args.output, args.title)


def _load_delivery(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of film CSV files into typed tables, quarantining malformed lines."""
    load_delivery(read_delivery(spark, args.input), args.output)


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load ratings and tags CSV files into typed tables, matching columns by header."""
    load_film_csv(spark, {"ratings": args.ratings, "tags": args.tags}, args.output)


def _apply_delivery(spark: SparkSession, args: Namespace) -> None:
    """Merge a folder of film CSV files into the tables in FOLDER and regenerate the reports."""
    tables = FilmTables(spark, args.folder)
    if args.load:
        tables.load(args.load)
    run_film_pipeline(read_delivery(spark, args.input), tables, args.output, args.title)


def _word_count_report(spark: SparkSession, args: Namespace) -> None:
    """Report the stages of a word count for each text file."""
    run_stage_report(read_corpus(spark, args.input), "file", args.output)


def _word_counts(spark: SparkSession, args: Namespace) -> None:
    """Count the words in a folder of text files."""
    run_word_counts(spark, args.input, args.output)


def _noise_report(spark: SparkSession, args: Namespace) -> None:
    """Summarise the threshold breaches in a time range."""
    bounds = (args.start, args.end, args.now)
    report_df = run_noise_report(spark, _readings_source(args), *bounds, args.threshold)
    write_csv(report_df, f"{args.output}/breaches.csv")


def _recompute_daily_breaches(spark: SparkSession, args: Namespace) -> None:
    """Recompute the daily breach table for one day or for all days."""
    run_daily_breaches(
        spark, _readings_source(args), args.table, args.day, args.threshold
    )


def _traffic_report(spark: SparkSession, args: Namespace) -> None:
    """Analyse the traffic readings in the lookback window."""
    run_traffic_report(
        spark, _readings_source(args), args.output, args.now, args.hours, args.floor
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the traffic report in FOLDER as new readings arrive in INPUT."""
    readings = stream_parquet(spark, args.input, SCHEMAS["sensor_readings"])
    report = RefreshedTrafficReport(spark, args.folder, args.hours, args.floor)
    await_queries(report.start(readings, AVAILABLE_NOW if args.once else args.period))


def _show_report(spark: SparkSession, args: Namespace) -> None:
    """Print the settings and the first rows of a refreshed traffic report."""
    report = RefreshedTrafficReport(spark, args.folder)
    report.settings().show()
    report.read(args.section).show(truncate=40)


def _fan_out(spark: SparkSession, args: Namespace) -> None:
    """Stream one topic to the traffic store and the live view independently."""
    await_queries(
        *TrafficFanOut(spark, _topic_from_args(args), args.folder)
        .start(args.every)
        .values()
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish serial lines to a topic as they arrive in a folder."""
    lines = stream_parquet(spark, args.input, SCHEMAS["serial_lines"])
    topic = _topic_from_args(args)
    quarantine = f"{args.folder}/quarantine"
    checkpoint = f"{args.folder}/checkpoint"
    if args.system == "noise":
        await_queries(
            *publish_volumes(lines, topic, quarantine, checkpoint, args.every)
        )
    else:
        await_queries(publish_sensors(lines, topic, checkpoint, args.every))


def _ingest_topic(spark: SparkSession, args: Namespace) -> None:
    """Ingest a topic into FOLDER/readings."""
    paths = (
        f"{args.folder}/{name}" for name in ("readings", "quarantine", "checkpoint")
    )
    await_queries(
        _WRITERS[args.system](spark, _topic_from_args(args), *paths, args.every)
    )


def _run_live_view(spark: SparkSession, args: Namespace) -> None:
    """Maintain a live view of a topic in a folder."""
    await_queries(
        _VIEWS[args.view](spark, args.folder).start(
            _topic_from_args(args), args.every, args.offsets
        )
    )


def _show_live_view(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a live view."""
    _VIEWS[args.view](spark, args.folder).read().show(truncate=40)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill FOLDER/readings with missing traffic messages that the topic still retains."""
    catch_up(
        spark,
        _topic_from_args(args),
        f"{args.folder}/readings",
        f"{args.folder}/quarantine",
    )


def _deduplicate_store(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of the traffic store."""
    compact(spark, args.store, args.output)


def _remove_replays(spark: SparkSession, args: Namespace) -> None:
    """Copy the noise readings, separating out those replayed after a writer restart."""
    remove_replays(
        spark, _readings_source(args), args.output, args.step_ms, args.least_length
    )


def _compact_files(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in a store's date partitions before FIRST_OPEN."""
    store = _STORES[args.system](args.store)
    compact_small_files(spark, store, args.first_open, args.file_bytes).show(100)


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a store or a result table that are no longer read."""
    store_folders = sensor_store(args.folder).superseded(spark)
    for folder in (
        store_folders
        + ResultTable(spark, args.folder, retained=args.retained).superseded()
    ):
        print(folder)


def _readings_source(args: Namespace) -> ReadingsSource:
    return (
        DatabaseTable(args.jdbc, args.store, [args.split_by])
        if args.jdbc
        else args.store
    )


def _parse_milliseconds(text: str) -> timedelta:
    return timedelta(milliseconds=float(text))


def _topic_from_args(args: Namespace) -> Topic:
    if args.brokers:
        return KafkaTopic(args.topic, {"kafka.bootstrap.servers": args.brokers})
    return FolderTopic(args.topic, args.topic.rstrip("/").rpartition("/")[2])


_SOURCE_ARGS = "store --jdbc --split-by"
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], str]] = {
    "queries": (_list_queries, ""),
    "query": (_run_query, "name data_dir --output"),
    "ratings-report": (_ratings_report, "input output title"),
    "load-delivery": (_load_delivery, "input output"),
    "load-csv": (_load_csv, "ratings tags output"),
    "apply-delivery": (_apply_delivery, "input folder output title --load"),
    "text-report": (_word_count_report, "input output"),
    "word-counts": (_word_counts, "input output"),
    "noise-report": (
        _noise_report,
        f"{_SOURCE_ARGS} output --start --end --now --threshold",
    ),
    "daily-breaches": (
        _recompute_daily_breaches,
        f"{_SOURCE_ARGS} table --day --threshold",
    ),
    "traffic-report": (_traffic_report, f"{_SOURCE_ARGS} output --now --hours --floor"),
    "refresh": (_refresh, "input folder --hours --floor --period --once"),
    "show-report": (_show_report, "folder --section"),
    "fan-out": (_fan_out, "topic folder --brokers --every"),
    "publish": (_publish, "system input topic folder --brokers --every"),
    "store": (_ingest_topic, "system topic folder --brokers --every"),
    "watch": (_run_live_view, "view topic folder --brokers --every --offsets"),
    "show": (_show_live_view, "view folder"),
    "catch-up": (_backfill, "topic folder --brokers"),
    "compact": (_deduplicate_store, "store output"),
    "remove-replays": (
        _remove_replays,
        f"{_SOURCE_ARGS} output --step-ms --least-length",
    ),
    "merge-files": (_compact_files, "system store first_open --file-bytes"),
    "superseded": (_list_superseded, "folder --retained"),
}


def _build_parser() -> argparse.ArgumentParser:
    arg_options = {
        "name": {
            "choices": sorted(get_all_queries()),
            "metavar": "name",
            "help": "one of the queries",
        },
        "system": {"choices": _WRITERS},
        "view": {"choices": _VIEWS},
        "title": {"help": "the film whose yearly trend is reported"},
        "topic": {"help": "a folder, or with --brokers the name of a Kafka topic"},
        "--output": {
            "help": "a new folder for the result as Parquet; by default it is printed"
        },
        "--start": {
            "help": "yyyy-MM-dd HH:mm:ss; without both bounds, the last 24 hours"
        },
        "--now": {"type": datetime.fromisoformat, "default": datetime.now()},
        "--day": {"type": date.fromisoformat},
        "--threshold": {"type": float, "default": sensors.BREACH_THRESHOLD},
        "--hours": {"type": float, "default": sensors.LOOKBACK_HOURS},
        "--floor": {"type": float, "default": sensors.NOISE_FLOOR},
        "--jdbc": {"help": "the URL of a database in which STORE is a table"},
        "--split-by": {
            "default": "kafka_offset",
            "help": "an integer column of that table",
        },
        "--load": {"help": "a data folder from which to fill new tables first"},
        "--period": {"default": REFRESH_PERIOD},
        "--once": {"action": "store_true", "help": "stop when all input is processed"},
        "--section": {"choices": SECTIONS, "default": "statistics"},
        "first_open": {
            "type": date.fromisoformat,
            "help": "the first date to leave alone",
        },
        "--step-ms": {
            "type": _parse_milliseconds,
            "default": GREATEST_STEP,
            "help": "most in a burst",
        },
        "--least-length": {
            "type": int,
            "default": LEAST_LENGTH,
            "help": "readings in a replay",
        },
        "--file-bytes": {"type": int, "default": TARGET_FILE_BYTES},
        "--retained": {
            "type": int,
            "default": 30,
            "help": "past versions to keep readable",
        },
        "--every": {
            "help": "such as '1 second'; by default, stop when all input is processed"
        },
        "--offsets": {"choices": ("earliest", "latest"), "default": "earliest"},
    }
    parser = argparse.ArgumentParser(prog="tallyflow")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **arg_options.get(arg_name, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.run(build_session(), args)
