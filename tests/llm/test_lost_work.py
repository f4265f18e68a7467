"""Test that corpus operators return the same rows after losing shuffle files and cached blocks."""

import zlib
from pathlib import Path

import pytest

import corpus_pipeline
from tallyflow.llm import queries
from tallyflow.session import MAX_BROADCAST_ROWS
from tests.support import rows, settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MAX_BROADCAST_ROWS.key: 0,
}


def list_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = map(Path, disk_manager.localDirsString())
    return {
        file for local_dir in local_dirs for file in local_dir.glob("*/shuffle_*.data")
    }


def drop_cache_and_shuffle_files(spark, baseline_files):
    """Unpersist all cached RDDs, delete shuffle files not in ``baseline_files`` and return their paths."""
    deleted_files = list_shuffle_files(spark) - baseline_files
    for file in deleted_files:
        file.unlink(missing_ok=True)
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    return deleted_files


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.packed_sequences,
        queries.quality_rules,
        queries.source_mix,
        queries.token_counts,
    ],
)
def test_recomputes_lost_shuffle_files_and_cached_blocks(spark, data_dir, query):
    baseline_files = list_shuffle_files(spark)
    with settings(spark, SHUFFLE_JOIN_CONF):
        result_df = query(spark, data_dir)
        expected = rows(result_df)
        deleted_files = drop_cache_and_shuffle_files(spark, baseline_files)
        assert expected and deleted_files
        assert rows(result_df) == expected
        assert list_shuffle_files(spark) - baseline_files - deleted_files


def test_sequences_match_packing_plan_after_block_loss_at_every_checkpoint(
    spark, data_dir, monkeypatch
):
    plan_df = corpus_pipeline.run(spark, data_dir)
    pieces = plan_df.collect()
    baseline_files = list_shuffle_files(spark)
    deletions = []
    original_checkpoint = type(plan_df).checkpoint

    def drop_blocks_then_checkpoint(df):
        deletions.append(drop_cache_and_shuffle_files(spark, baseline_files))
        return original_checkpoint(df)

    monkeypatch.setattr(type(plan_df), "checkpoint", drop_blocks_then_checkpoint)
    sequences_df = corpus_pipeline.training_sequences(spark, data_dir)
    ids_by_sequence = dict(sequences_df.select("sequence_id", "ids").collect())
    assert sum(map(bool, deletions)) >= 10
    assert sum(map(len, ids_by_sequence.values())) == 4 * sum(
        piece.length for piece in pieces
    )
    for piece in pieces:
        piece_bytes = ids_by_sequence[piece.sequence_id][4 * piece.offset :][
            : 4 * piece.length
        ]
        assert zlib.crc32(piece_bytes) == piece.ids_crc32
