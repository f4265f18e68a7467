"""Salted joins and top-k match their unsalted equivalents and spread hot keys across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tallyflow.operators.correlation import align_sensors
from tallyflow.operators.ranking import latest_k
from tallyflow.operators.ratings import enrich_ratings
from tallyflow.operators.skew import Salt, lookup_join, many_to_many_join, salted_join
from tallyflow.session import MAX_BROADCAST_ROWS, MIN_SLICE_ROWS, get_parallelism
from tests.support import get_physical_plan, readings, rows, settings, table

pytestmark = pytest.mark.usefixtures("tiny_slices")


def make_keyed_df(spark, value_col, key_counts):
    records = [(key, i % 5) for key, count in key_counts.items() for i in range(count)]
    return table(spark, f"key string, {value_col} int", records)


@pytest.fixture
def facts(spark):
    key_counts = {"both": 40, "left": 40, "lonely": 30, None: 30, "right": 1, "x": 1}
    return make_keyed_df(spark, "fact", key_counts)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join(spark, facts, how):
    lookup = make_keyed_df(
        spark, "detail", {"both": 2, "left": 1, None: 1, "unused": 1}
    )
    assert rows(salted_join(facts, lookup, ["key"], how)) == rows(
        facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("keep_unmatched", [False, True])
def test_many_to_many_join(spark, facts, keep_unmatched):
    right_df = make_keyed_df(
        spark, "other", {"both": 30, "right": 30, "left": 1, None: 20}
    )
    expected = facts.join(right_df, "key", "left" if keep_unmatched else "inner")
    assert rows(many_to_many_join(facts, right_df, ["key"], keep_unmatched)) == rows(
        expected
    )


def aligned(spark):
    return align_sensors(
        readings(spark, [("SOUND", 60, 0), ("DISTANCE", 7, 0)] * 5000).coalesce(1)
    )


def enriched(spark):
    ratings = table(spark, "movie_ratings", [(1, 1, 3.0, 0)] * 5000)
    tags = table(spark, "movie_tags", [(1, 1, str(i), 0) for i in range(5000)])
    movies = table(spark, "movies", [(1, "A", "War")])
    links = table(spark, "movie_links", [])
    return enrich_ratings(ratings, movies, tags, links)


@pytest.mark.parametrize("operator", [aligned, enriched])
def test_small_key_with_high_join_fan_out_is_balanced_across_tasks(spark, operator):
    with settings(spark, {MIN_SLICE_ROWS.key: MIN_SLICE_ROWS.default}):
        task_ids_df = operator(spark).select(spark_partition_id().alias("task"))
        task_counts_df = task_ids_df.groupBy("task").count()
        rows_per_task = [count for _, count in task_counts_df.collect()]
    assert sum(rows_per_task) == 5000 * 5000
    assert max(rows_per_task) < 1.5 * sum(rows_per_task) / get_parallelism(spark)


def test_only_hot_keys_are_salted(spark):
    key = when(col("id") < 3000, -1).otherwise(col("id"))
    skewed_df = spark.range(9000).withColumn("key", key)
    salt = Salt.fit(skewed_df, ["key"])
    bucket_counts_df = salt.deal(skewed_df).groupBy("key", salt.column).count()
    assert len(salt.ways) == 1
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 600


@pytest.mark.parametrize("limit, broadcast", [(2, True), (1, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, facts, capsys, limit, broadcast
):
    lookup = make_keyed_df(spark, "detail", {"both": 1, "left": 1})
    conf = {MAX_BROADCAST_ROWS.key: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    with settings(spark, conf):
        joined_df = lookup_join(facts, lookup, ["key"])
        assert (
            "BroadcastHashJoin" in get_physical_plan(joined_df, capsys)
        ) == broadcast
        assert joined_df.count() == 80


def test_mismatched_join_key_types_raise(spark):
    with pytest.raises(TypeError, match="same type"):
        salted_join(spark.range(3), table(spark, "id int", [(1,)]), ["id"])


@pytest.mark.parametrize("k", [3, 1200])
def test_latest_k(spark, k):
    latest_df = latest_k(
        spark.range(3000).withColumn("key", col("id") % 2), ["key"], ["id"], k
    )
    expected = [(key, n + 1, 2998 + key - 2 * n) for key in (0, 1) for n in range(k)]
    assert rows(latest_df, "key", "place", "id") == expected
