"""Candidate generation for the Jaccard join: turns MinHash LSH buckets into verification jobs.

A *node* is a distinct set of shingles. A *job* holds a list of ``nodes`` with a bounded total text
size, and the ``pairs`` of indices into that list to compare. If ``pairs`` is null, the first node
is compared with all the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyflow.llm.batches import map_batches
from tallyflow.llm.bloom import BloomFilter
from tallyflow.llm.minhash import SIGNATURE_DTYPE, SimilarityConfig
from tallyflow.operators.skew import lookup_join, salted_join
from tallyflow.session import IntSetting, materialize, get_parallelism

# Buckets with more nodes than this are treated as skewed and split into blocks of about this size.
BLOCK_NODES = IntSetting("spark.tallyflow.llm.blockNodes", 768)
# A job compares two chunks of texts, each of about this many bytes.
RUN_BYTES = IntSetting("spark.tallyflow.llm.runBytes", 2**20)
PAIR_TYPE = np.dtype("<u2")
_PAIR_BATCH_SIZE = 2**16


def find_shared_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``node``, ``band``, ``bucket`` and ``size`` for LSH buckets with multiple nodes."""
    band = col("band")
    band_bytes = similarity.band_rows * SIGNATURE_DTYPE.itemsize
    band_values = substring("signature", band * band_bytes + 1, band_bytes)
    banded = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    )
    banded = banded.select("node", "band", xxhash64(band, band_values).alias("bucket"))
    bucket_sizes = banded.groupBy("bucket").agg(count("*").alias("size"))
    shared_buckets = materialize(bucket_sizes.filter(col("size") > 1))
    members = materialize(BloomFilter.of(shared_buckets, "bucket").hits(banded))
    return materialize(salted_join(members, shared_buckets, ["bucket"]))


def crowded(buckets: DataFrame) -> DataFrame | None:
    """Return the rows of skewed buckets (larger than one block), or None if there are none."""
    skewed = buckets.filter(col("size") > BLOCK_NODES.of(buckets.sparkSession))
    return skewed if skewed.count() else None


def build_pivot_jobs(crowd: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build jobs that compare each node in a skewed bucket with its pivot.

    Nodes are scored by the total size of their skewed buckets. A node's pivot is the
    highest-scoring node in any of those buckets.
    """
    scores = crowd.groupBy("node").agg(struct(F.sum("size"), "node").alias("claim"))
    top_scores = (
        crowd.join(scores, "node").groupBy("bucket").agg(F.max("claim").alias("claim"))
    )
    by_node = lookup_join(crowd, top_scores, ["bucket"]).groupBy("node")
    pivots = by_node.agg(F.max("claim")["node"].alias("pivot"))
    pivots = materialize(pivots.join(nodes.select("node", "first.n_bytes"), "node"))

    num_chunks = ceil(
        F.sum(col("n_bytes") + 1) / RUN_BYTES.of(nodes.sparkSession)
    ).alias("runs")
    with_chunk_counts = lookup_join(
        pivots, pivots.groupBy("pivot").agg(num_chunks), ["pivot"]
    )
    members = concat(array("pivot"), collect_list("node")).alias("nodes")
    jobs = with_chunk_counts.groupBy("pivot", _share(col("runs"))).agg(members)
    return _with_job_id(jobs.select("nodes", lit(None).cast("binary").alias("pairs")))


def pair_jobs(
    buckets: DataFrame,
    crowd: DataFrame | None,
    nodes: DataFrame,
    cliques: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build jobs for all plausible candidate pairs that share a bucket but not a clique.

    Each pair is assigned to exactly one job.
    """
    blocks = _small_bucket_blocks(buckets)
    if crowd is not None:
        blocks = blocks.unionByName(_skewed_bucket_blocks(crowd, cliques))
    clique = coalesce("clique", -1 - col("node"))
    member = struct("block", "node", clique, "first.n_bytes", "signature")
    # A tile pairs two blocks from the same bucket, or a block with itself.
    tiles = (
        blocks.join(nodes, "node")
        .join(cliques, "node", "left")
        .withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select("bucket", "band", "low", "high", member.alias("member"))
        .repartition(get_parallelism(nodes.sparkSession), "bucket", "low", "high")
        .groupBy("bucket", "band", "low", "high")
        .agg(sort_array(collect_list("member")).alias("members"))
        .select("band", "members", (col("low") < col("high")).alias("across"))
    )
    return _with_job_id(_prune_tiles(tiles, similarity))


def _share(num_shards: Column) -> Column:
    return pmod(xxhash64("node"), num_shards)


def _with_job_id(jobs: DataFrame) -> DataFrame:
    return materialize(jobs.withColumn("job", monotonically_increasing_id()))


def _small_bucket_blocks(buckets: DataFrame) -> DataFrame:
    """Assign each small bucket to a single block.

    Buckets with identical nodes are deduplicated, since the first band already covers all pairs.
    """
    return (
        buckets.filter(col("size") <= BLOCK_NODES.of(buckets.sparkSession))
        .groupBy("bucket", "band")
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .groupBy("nodes")
        .agg(F.min("band").alias("band"), min_by("bucket", "band").alias("bucket"))
        .select("bucket", "band", explode("nodes").alias("node"))
        .withColumns({"block": lit(0).cast("long"), "partners": lit(1).cast("long")})
    )


def _skewed_bucket_blocks(crowd: DataFrame, cliques: DataFrame) -> DataFrame:
    """Assign each node a ``block``, to be compared with its bucket's first ``partners`` blocks.

    The bucket's largest clique fills the last blocks, which need no comparison with each other.
    """
    block_size = BLOCK_NODES.of(crowd.sparkSession)
    members = crowd.join(cliques, "node", "left")
    clique_sizes = members.groupBy("bucket", "size", "clique").agg(
        count("clique").alias("count")
    )
    layouts = clique_sizes.groupBy("bucket").agg(
        max_by("clique", "count").alias("largest"),
        ceil((F.max("size") - F.max("count")) / block_size).alias("outer"),
        ceil(F.max("count") / block_size).alias("inner"),
    )
    num_outer = col("outer")
    num_inner = col("inner")
    in_largest_clique = col("clique") == col("largest")
    block = when(in_largest_clique, num_outer + _share(num_inner)).otherwise(
        _share(num_outer)
    )
    num_partners = when(in_largest_clique, num_outer).otherwise(num_outer + num_inner)
    joined = lookup_join(members, layouts.filter(num_outer > 0), ["bucket"])
    return joined.select(
        "bucket", "band", "node", block.alias("block"), num_partners.alias("partners")
    )


def _prune_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    chunk_bytes = RUN_BYTES.of(tiles.sparkSession)

    def prune_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for band, members, is_cross_block in zip(
            batch["band"], batch["members"], batch["across"]
        ):
            blocks, nodes, cliques, sizes, signatures = map(
                np.asarray, members.values.flatten()
            )
            signatures = np.frombuffer(b"".join(signatures), SIGNATURE_DTYPE).reshape(
                len(nodes), -1
            )
            order_key = blocks if is_cross_block.as_py() else nodes
            pairs = np.array(
                np.nonzero(
                    (order_key[:, None] < order_key) & (cliques[:, None] != cliques)
                )
            )
            parts = np.hsplit(
                pairs, range(_PAIR_BATCH_SIZE, pairs.shape[1], _PAIR_BATCH_SIZE)
            )
            deduplicated = (
                similarity.first_met_in(band.as_py(), signatures, part)
                for part in parts
            )
            pairs = np.hstack(
                [similarity.plausible(signatures, part) for part in deduplicated]
            )
            if pairs.size:
                yield _split_tile(nodes, sizes, pairs, chunk_bytes)

    return map_batches(tiles, prune_batch, "nodes array<long>, pairs binary")


def _split_tile(
    nodes: np.ndarray, sizes: np.ndarray, pairs: np.ndarray, chunk_bytes: int
) -> dict:
    """Split a tile's pairs into jobs that each need at most two chunks of its texts."""
    required_bytes = np.where(
        np.bincount(pairs.ravel(), minlength=len(nodes)) > 0, sizes, 0
    )
    chunk_ids = (
        np.cumsum(required_bytes, dtype=np.int64) - required_bytes
    ) // chunk_bytes
    job_ids = chunk_ids[pairs[0]] * (chunk_ids[-1] + 1) + chunk_ids[pairs[1]]
    sort_order = np.argsort(job_ids, kind="stable")
    jobs = {"nodes": [], "pairs": []}
    for job_pairs in np.hsplit(
        pairs[:, sort_order], np.flatnonzero(np.diff(job_ids[sort_order])) + 1
    ):
        is_member = np.bincount(job_pairs.ravel(), minlength=len(nodes)) > 0
        jobs["nodes"].append(nodes[is_member])
        jobs["pairs"].append(
            (np.cumsum(is_member) - 1)[job_pairs].astype(PAIR_TYPE).tobytes()
        )
    return jobs
