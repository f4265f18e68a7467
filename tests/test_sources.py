import uuid
from datetime import UTC, datetime
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import spark_partition_id

from tallyflow.operators.time_ranges import between
from tallyflow.plans.ratings_report import read_film_csv
from tallyflow.session import (
    CHECKPOINT_DIR_CONF,
    materialize,
    get_shared_folder,
    new_work_path,
)
from tallyflow.sources.csv_files import read_csv, write_csv
from tallyflow.sources.results import ResultTable
from tallyflow.sources.stores import ParquetStore
from tallyflow.sources.tables import SCHEMAS
from tallyflow.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from tests.support import at, in_order, get_physical_plan, rows, settings, table


def test_checkpoints_and_work_paths_use_configured_shared_folder(spark):
    folder = spark.conf.get(CHECKPOINT_DIR_CONF)
    assert materialize(spark.range(3)).count() == 3
    assert folder in spark.sparkContext.getCheckpointDir()
    assert new_work_path(spark, "job").startswith(f"{folder}/job-")


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_csv_round_trip(spark, tmp_path):
    texts = [None, "", " ", " a ", '"', '\\"', "a\\", "a,b", "#", "null", "007"]
    texts += ["\r", "a\r\nb", "\n"]
    records = [
        (text, 2**62, 0.1 + 0.2, at(microseconds=1), text) for text in texts
    ] + [(None,) * 5]
    input_df = table(
        spark, "a string, n long, x double, t timestamp_ntz, b string", records
    )
    assert rows(write_csv(input_df, str(tmp_path / "out"))) == in_order(records)
    assert rows(read_csv(spark, str(tmp_path / "out"), input_df.schema)) == in_order(
        records
    )


def test_single_multiline_csv_is_read_in_parallel(spark, tmp_path):
    tags = ["plain", 'a\n"b"\n\nc', "\r\n", '1,2,"x",3\n' * 400, '"', "", None]
    records = [(i, i % 7, tags[i % 7] if i % 5 else "plain", i) for i in range(300)]
    path = str(tmp_path / "tags.csv")
    write_csv(table(spark, "movie_tags", records), path, single_file=True)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": 2500,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, small_partition_conf):
        loaded_df = read_csv(spark, path, SCHEMAS["movie_tags"]).select(
            "*", spark_partition_id()
        )
        loaded_rows = loaded_df.collect()
    assert in_order(row[:4] for row in loaded_rows) == records
    assert len({row[4] for row in loaded_rows}) >= 8
    # The restored config would split the file differently, which must not affect the result.
    assert rows(loaded_df, *loaded_df.columns[:4]) == records


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "userId,movieId,rating,timestamp\r\n1,2,3.5,4\r\n", "utf-8-sig"
    )
    (tmp_path / "b.csv").write_text(
        'MOVIEID,"x,y",timestamp,rating,user_id\n20,z,40,,10\n\n,,,,'
    )
    loaded_df = read_film_csv(spark, str(tmp_path), "ratings")
    assert rows(loaded_df) == [(None,) * 4, (1, 2, 3.5, 4), (10, 20, None, 40)]


@pytest.mark.parametrize(
    "content, complaint",
    [
        ("a,c\n1,2", "lacks b"),
        ("a,b,B\n1,2,3", "repeats b"),
        ('a,b\n1,5" disk\n', "has a quote"),
    ],
)
def test_invalid_csv_header_or_quoting_raises(spark, tmp_path, content, complaint):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(ValueError, match=f"in.csv {complaint}"):
        read_csv(spark, str(tmp_path), "a int, b string")


def test_csv_schema_is_inferred_if_omitted_and_enforced_if_declared(spark, tmp_path):
    file = tmp_path / "in.csv"
    file.write_text('id,score,name\n1,2.5,"a ""b"""\n')
    inferred_df = read_csv(spark, str(file))
    assert inferred_df.dtypes == [
        ("id", "int"),
        ("score", "double"),
        ("name", "string"),
    ]
    assert rows(inferred_df) == [(1, 2.5, 'a "b"')]
    with pytest.raises(SparkRuntimeException, match="MALFORMED_RECORD"):
        read_csv(spark, str(file), "id int, score int, name string").collect()


def test_store_appends_idempotently_and_prunes_date_partitions(spark, tmp_path, capsys):
    store = ParquetStore(str(tmp_path / "store"), "time timestamp_ntz, n int", "time")
    with pytest.raises(AnalysisException):
        store.read(spark)
    assert rows(store.create(spark).read(spark)) == []

    records = [(at(days=day), day) for day in range(3)]
    for batch_id in (0, 1, 1):
        store.append(table(spark, store.schema, records), batch_id)
    assert rows(store.read(spark)) == sorted(records * 2)
    day_df = between(store.scan(spark), "time", at(days=1), at(days=1, hours=5))
    assert rows(day_df, "n") == [(1,), (1,)]
    assert (
        "2025-04-15"
        in get_physical_plan(day_df, capsys)
        .split("PartitionFilters")[1]
        .splitlines()[0]
    )


def test_upserts_match_dict_updates_and_old_versions_expire(spark, tmp_path):
    result, expected = ResultTable(spark, str(tmp_path), ["key"], retained=2), {}
    for version in [0, 1, 2, 3, 4, 6, 7, 8, 9, 10]:
        changes = {version % 5: [version, -version], None: [version]}
        expected |= changes
        records = [(key, n) for key, numbers in changes.items() for n in numbers]
        result.upsert(table(spark, "key int, n int", records), version)
        assert rows(result.read()) == in_order(
            (k, n) for k, ns in expected.items() for n in ns
        )
    assert len(list(tmp_path.iterdir())) == 4
    keys_df = table(spark, "key int", [(0,), (4,), (4,), (77,)])
    assert rows(result.lookup(keys_df, before=9)) == [(0, 0), (0, 0), (4, -4), (4, 4)]


def test_replace_is_idempotent_and_rejects_out_of_order_versions(spark, tmp_path):
    result = ResultTable(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        result.read()
    result.replace(spark.range(1), 5)
    result.replace(spark.range(9), 5)
    with pytest.raises(ValueError, match="past version 4"):
        result.replace(spark.range(9), 4)
    assert rows(result.read()) == [(0,)]


def test_retention_preserves_versions_from_previous_runs(spark, tmp_path):
    ResultTable(spark, str(tmp_path)).replace(spark.range(1))
    reopened_table = ResultTable(spark, str(tmp_path), retained=1)
    for size in range(2, 6):
        reopened_table.replace(spark.range(size))
    assert reopened_table.read(0).count() == 1
    assert len(list(tmp_path.iterdir())) == 3


def test_kafka_records_map_to_messages_and_back(spark):
    columns = "key binary, value binary, topic string, partition int, offset long"
    noon = datetime(2025, 7, 1, 12, 0, 0, 5, tzinfo=UTC)
    local = datetime(2025, 7, 1, 14, 0, 0, 5)
    records = [(b"room", b"7", "t", 1, 2**40, noon), (None, None, "t", 0, 0, noon)]
    kafka_df = table(spark, f"{columns}, timestamp timestamp", records)
    messages = from_kafka_records(kafka_df, "Europe/Berlin")
    assert rows(messages) == [
        ("t", 0, 0, "t", local, None),
        ("t", 1, 2**40, "room", local, b"7"),
    ]
    assert rows(to_kafka_records(messages), "key", "value") == [
        ("room", b"7"),
        ("t", None),
    ]


def test_kafka_subscribe_forwards_caller_options(spark):
    session = MagicMock()
    KafkaTopic("sensors", {"maxOffsetsPerTrigger": "9"}).subscribe(
        session, "unused", "latest"
    )
    session.readStream.load.assert_called_once_with(
        format="kafka",
        subscribe="sensors",
        startingOffsets="latest",
        maxOffsetsPerTrigger="9",
    )


def test_kafka_subscribe_limits_offsets_per_trigger_by_default(spark):
    session = MagicMock(conf=spark.conf, sparkContext=spark.sparkContext)
    KafkaTopic("sensors", {}).subscribe(session, "unused", "earliest")
    assert int(session.readStream.load.call_args.kwargs["maxOffsetsPerTrigger"]) > 0


def test_invalid_starting_offset_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="earliest"):
        FolderTopic(str(tmp_path), "t").subscribe(spark, str(tmp_path), "yesterday")


# Daylight saving time ends in Berlin at 03:00 on 26 October 2025.
READINGS = [
    (-(2**62), "ü 'x' ", datetime(2025, 3, 30, 1, 30, 0, 1), None),
    (5, "", datetime(2025, 10, 26, 0, 30), 1023),
    (6, "", datetime(2025, 10, 26, 1, 30), 1023),
    (2**62, "room", datetime(2025, 10, 26, 2, 30, 0, 999_999), -7),
]


@pytest.fixture(params=["UTC", "Europe/Berlin"])
def machine_zone(spark, request):
    jvm_time_zone = spark._jvm.java.util.TimeZone
    original_zone = jvm_time_zone.getDefault()
    jvm_time_zone.setDefault(jvm_time_zone.getTimeZone(request.param))
    yield request.param
    jvm_time_zone.setDefault(original_zone)
