"""Shared test data builders and assertion helpers."""

import itertools
import json
import os
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyflow.sources.tables import MESSAGE_SCHEMA, SCHEMAS
from tallyflow.sources.topics import FolderTopic

START = datetime(2025, 4, 14)


def at(seconds=0, **timedelta_kwargs):
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def make_arrow_table(schema, records):
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )


def table(spark, schema, records):
    """Create a DataFrame from tuples. ``schema`` is a dataset name or a DDL string."""
    return spark.createDataFrame(
        make_arrow_table(schema, records), SCHEMAS.get(schema, schema)
    )


def volumes(spark, series, device="room"):
    """Create a DataFrame of noise readings from ``(second, volume)`` pairs."""
    records = [
        (i, device, at(second), volume) for i, (second, volume) in enumerate(series)
    ]
    return table(spark, "volume_readings", records)


def make_reading_records(entries, device="kerb", first_offset=0):
    """Build stored traffic records from ``(type, value, second)`` tuples given in arrival order."""
    return [
        ("sensors", 0, offset, device, sensor_type, value, at(second), at(offset))
        for offset, (sensor_type, value, second) in enumerate(entries, first_offset)
    ]


def readings(spark, entries):
    return table(spark, "sensor_readings", make_reading_records(entries))


def make_message_records(payloads, device="board", first_offset=0):
    """Build message records one second apart. Payloads may be bytes, text or JSON-serializable."""

    def encode_payload(payload):
        if payload is None or isinstance(payload, bytes):
            return payload
        return (payload if isinstance(payload, str) else json.dumps(payload)).encode()

    return [
        ("sensors", 0, offset, device, at(offset), encode_payload(payload))
        for offset, payload in enumerate(payloads, first_offset)
    ]


def messages(spark, payloads):
    return table(spark, MESSAGE_SCHEMA, make_message_records(payloads))


class FileFeed:
    """A streaming source directory that tests append Parquet files to, one at a time."""

    def __init__(self, directory, schema=MESSAGE_SCHEMA, partitions=6):
        self.folder = Path(directory)
        self.schema = schema
        self.files = 0
        self.sent = 0
        self.folder.mkdir()
        self.topic = FolderTopic(
            str(directory), "sensors", partitions, files_per_batch=1
        )

    def add(self, records):
        path = self.folder / f"{self.files:04d}.parquet"
        pq.write_table(make_arrow_table(self.schema, records), path)
        # The file stream source processes files in modification time order.
        os.utime(path, (START.timestamp() + self.files,) * 2)
        self.files += 1

    def send(self, payloads, device="board"):
        self.add(make_message_records(payloads, device, self.sent))
        self.sent += len(payloads)

    def stream(self, spark):
        reader = spark.readStream.schema(SCHEMAS[self.schema]).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(self.folder))


def delete_last_commit(checkpoint_dir):
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration within a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def measure_input_rows(spark, action):
    """Run ``action`` and return the number of input rows its tasks read."""
    return _sum_stage_metric(spark, action, lambda stage: stage.inputRecords())


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return the number of shuffle bytes its tasks wrote."""
    return _sum_stage_metric(spark, action, lambda stage: stage.shuffleWriteBytes())


def list_shuffle_files(spark):
    """Return the session's shuffle data files currently on disk."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        f
        for local_dir in disk_manager.localDirsString()
        for f in Path(local_dir).glob("*/shuffle_*.data")
    }


def bytes_on_disk(files):
    """Return the total size of ``files`` in bytes, skipping any that no longer exist."""
    total = 0
    for file in files:
        with suppress(FileNotFoundError):
            total += file.stat().st_size
    return total


def _sum_stage_metric(spark, action, get_metric):
    def iter_stage_metrics():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
        newest_first = stages.iterator()
        while newest_first.hasNext():
            stage = newest_first.next()
            yield stage.stageId(), get_metric(stage)

    last_stage_id, _ = next(iter_stage_metrics(), (-1, 0))
    action()
    return sum(
        value
        for _, value in itertools.takewhile(
            lambda stage: stage[0] > last_stage_id, iter_stage_metrics()
        )
    )


def in_order(records):
    """Sort records as tuples with nulls first, comparing non-float values before rounded floats."""

    def sort_key(record):
        exact_key = [
            (v is not None, 0 if v is None or isinstance(v, float) else v)
            for v in record
        ]
        return exact_key, [round(v, 6) for v in record if isinstance(v, float)]

    return sorted(map(tuple, records), key=sort_key)


def rows(df, *columns):
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    return in_order((df.select(*columns) if columns else df).collect())


def column(df, name, by):
    """Collect the values of column ``name``, ordered by column ``by``."""
    return [
        row[1] for row in sorted(df.select(by, name).collect(), key=lambda row: row[0])
    ]


def assert_rows_equal(actual, expected):
    """Assert that the rows are equal, ignoring order and with a float tolerance of 1e-9."""
    actual = in_order(actual)
    expected = in_order(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_values)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the datasets in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, data_dir, sql):
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(
        *(zip(*result.to_pydict().values()) for result in (actual, expected))
    )


def get_physical_plan(df, capsys):
    """Return the formatted physical plan as a string."""
    df.explain("formatted")
    return capsys.readouterr().out
