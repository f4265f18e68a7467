"""Results stay the same when shuffle output is lost and its tasks are recomputed."""

import itertools
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from tallyflow.operators.series import SlicedSeries, row_number
from tallyflow.operators.skew import many_to_many_join
from tests.support import in_order, rows, settings

MANY_TASKS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 40,
}


def numbered(skewed):
    return (
        SlicedSeries.of(skewed.select("key"), [], ["key"]).add(n=row_number()).to_df()
    )


def joined(skewed):
    return many_to_many_join(skewed, skewed.withColumnRenamed("id", "other"), ["key"])


@pytest.mark.parametrize("operator", [numbered, joined])
def test_recomputed_tasks_partition_rows_deterministically(
    spark, tiny_slices, operator
):
    # The environment can override spark.local.dir, so get the directories from the block manager.
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    key = when(col("id") % 3 == 0, 300).otherwise(col("id"))
    with settings(spark, MANY_TASKS_CONF):
        result = operator(spark.range(600).withColumn("key", key))
        expected = rows(result.select("*"))
        existing_files = list_shuffle_files()
        row_iterator = result.toLocalIterator()
        first_half = list(itertools.islice(row_iterator, len(expected) // 2))
        lost_files = list_shuffle_files() - existing_files
        assert lost_files
        for file in lost_files:
            file.unlink()
        assert in_order([*first_half, *row_iterator]) == expected
        assert list_shuffle_files() - existing_files - lost_files
