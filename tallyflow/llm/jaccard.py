"""An n-gram Jaccard self-join with Bayesian candidate pruning (Satuluri and Parthasarathy, 2012).

1. Documents with identical shingle sets collapse into one *node*, so duplicates add no more work.
2. Nodes whose MinHash signatures match in a band share an LSH bucket. Large buckets are split into
   blocks, and each pair of blocks is a *tile* that can run in any task.
3. Within a tile, signatures are compared incrementally. A pair is pruned as soon as the posterior
   probability that it reaches the threshold falls below the tolerance.
4. The remaining candidates are batched into *jobs* with a bounded amount of text. Only their texts
   are shuffled, and their exact similarity is computed.

Candidate pairs are stored only in arrays, and a job returns one row per node. Neither buckets nor
neighbour lists are capped.

A very large group of near duplicates would still produce many tiles, so each node in a large bucket
is first compared with a representative *pivot* node. By the triangle inequality, nodes within half
the maximum Jaccard distance of the same pivot form a *clique*, whose links are counted without
pairwise comparison. ``drop_near_duplicates`` needs no link counts, so it widens each clique to all
nodes linked to the pivot.

Texts without words, including nulls, are duplicates of each other, as are repeated rows. The
threshold is inclusive, and texts are never truncated. A class (connected component) whose ids are
all null has a null ``class_id``. Empty input gives empty output, and ``drop_near_duplicates``
returns all columns unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from tallyflow.llm.batches import (
    create_local_df,
    map_batches,
    map_text_batches,
    sanitized_text,
)
from tallyflow.llm.bloom import BloomFilter
from tallyflow.llm.candidates import (
    PAIR_TYPE,
    crowded,
    pair_jobs,
    build_pivot_jobs,
    find_shared_buckets,
)
from tallyflow.llm.components import connected_components
from tallyflow.llm.documents import document_key, row_tiebreaker, row_struct
from tallyflow.llm.minhash import SimilarityConfig, exact_jaccard
from tallyflow.operators.skew import lookup_join, salted_join
from tallyflow.session import materialize, get_parallelism


@dataclass(frozen=True)
class _VerifiedPairs:
    """The verified links from one job, stored as ``pairs`` of indices into ``members``."""

    members: pa.StructArray
    pairs: np.ndarray
    jaccard: np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus and its LSH buckets, used to compute similar pairs and near-duplicate classes."""

    docs: DataFrame
    similarity: SimilarityConfig
    rows: DataFrame
    nodes: DataFrame
    buckets: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ) -> JaccardJoin:
        """Build the LSH buckets. ``docs`` is re-evaluated later, so it must be deterministic."""
        signatures_df = materialize(_compute_signatures(docs, similarity))
        nodes_df = materialize(
            signatures_df.groupBy("digest")
            .agg(
                F.min(struct(isnull("doc_id"), "doc_id", "key", "n_bytes")).alias(
                    "first"
                ),
                any_value("signature").alias("signature"),
                count("*").alias("copies"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        buckets_df = find_shared_buckets(nodes_df, similarity)
        return cls(
            docs,
            similarity,
            signatures_df.select("doc_id", "key", "digest"),
            nodes_df,
            buckets_df,
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` for each linked pair of shingle sets.

        Each distinct set is represented by its smallest id (``copy_of`` in :meth:`classes`).
        """

        def to_pair_columns(found: _VerifiedPairs) -> dict:
            left, right = (
                found.members.field("doc_id").take(indices) for indices in found.pairs
            )
            return {"a": left, "b": right, "jaccard": pa.array(found.jaccard)}

        large_buckets_df = crowded(self.buckets)
        cliques_df = self._cliques(None, closeness=1)
        jobs_df = pair_jobs(
            self.buckets, large_buckets_df, self.nodes, cliques_df, self.similarity
        )
        schema = "a long, b long, jaccard double"
        links_df = self._verify(
            jobs_df, self.similarity.threshold, to_pair_columns, schema
        )
        ids = sort_array(array("a", "b"))
        return links_df.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard"
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``n_links``, ``class_size`` and ``copy_of`` per row.

        ``n_links`` is the number of other rows similar to this one, including exact duplicates. A
        class is a connected component of the similarity graph, identified by its smallest id.
        """
        classes_df = self._classes(closeness=(1 + self.similarity.threshold) / 2)
        return classes_df.select(
            "doc_id", "class_id", "n_links", "class_size", "copy_of"
        )

    def survivors(self) -> DataFrame:
        """Return exactly one input row per class, preferring the smallest non-null id."""
        duplicates_df = self._classes(closeness=self.similarity.threshold).filter(
            col("class_size") > 1
        )
        keep_flags_df = materialize(duplicates_df.select("key", "stays").distinct())
        duplicate_filter = BloomFilter.of(keep_flags_df, "key")
        keyed_df = self.docs.select(row_struct(), document_key())
        deduped_df = (
            duplicate_filter.hits(keyed_df)
            .groupBy("key")
            .agg(min_by("row", row_tiebreaker()).alias("row"))
        )
        retained_df = deduped_df.join(
            keep_flags_df.filter(~col("stays")), "key", "left_anti"
        )
        return (
            duplicate_filter.misses(keyed_df)
            .select("row.*")
            .union(retained_df.select("row.*"))
        )

    def _classes(self, closeness: float) -> DataFrame:
        """Assign each row to a class. Valid for any ``closeness`` at or above the threshold.

        ``n_links`` is correct only if ``closeness`` is at least ``(1 + threshold) / 2``.
        """
        links_df = self._links(closeness)
        degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
        nodes_df = materialize(
            self.nodes.drop("signature")
            .join(connected_components(links_df.select("node", "root")), "node", "left")
            .join(degrees_df, "node", "left")
            .withColumn("root", coalesce("root", "node"))
        )
        classes_df = nodes_df.groupBy("root").agg(
            F.min("first").alias("leader"), F.sum("copies").alias("class_size")
        )
        return salted_join(
            self.rows, salted_join(nodes_df, classes_df, ["root"]), ["digest"]
        ).select(
            "doc_id",
            "key",
            "class_size",
            col("leader.doc_id").alias("class_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            col("first.doc_id").alias("copy_of"),
            (col("key") == col("leader.key")).alias("stays"),
        )

    def _cliques(
        self, large_buckets_df: DataFrame | None, closeness: float
    ) -> DataFrame:
        """Return ``node`` and ``clique`` for large-bucket nodes that match their pivot.

        ``closeness`` is the minimum Jaccard similarity to the pivot.
        """

        def to_clique_columns(found: _VerifiedPairs) -> dict:
            pivots, nodes = found.members.field("node").to_numpy()[found.pairs]
            return {"node": nodes, "clique": pivots}

        schema = "node long, clique long"
        if large_buckets_df is None:
            return create_local_df(self.docs.sparkSession, [], schema)
        return materialize(
            self._verify(
                build_pivot_jobs(large_buckets_df, self.nodes),
                closeness,
                to_clique_columns,
                schema,
            )
        )

    def _links(self, closeness: float) -> DataFrame:
        """Return edges from ``node`` to ``root``, each with a partial ``links`` count."""
        large_buckets_df = crowded(self.buckets)
        cliques_df = self._cliques(large_buckets_df, closeness)
        jobs_df = pair_jobs(
            self.buckets, large_buckets_df, self.nodes, cliques_df, self.similarity
        )
        schema = "node long, root long, links long"
        links_df = self._verify(
            jobs_df, self.similarity.threshold, _summarise_links, schema
        )
        if large_buckets_df is not None:
            members_df = cliques_df.join(self.nodes.select("node", "copies"), "node")
            totals_df = members_df.groupBy("clique").agg(F.min("node"), F.sum("copies"))
            members_df = lookup_join(
                members_df, totals_df.toDF("clique", "root", "total"), ["clique"]
            )
            links_df = links_df.union(
                members_df.select("node", "root", col("total") - col("copies"))
            )
        return materialize(links_df)

    def _verify(
        self,
        jobs_df: DataFrame,
        min_jaccard: float,
        to_columns: Callable[[_VerifiedPairs], dict],
        schema: str,
    ) -> DataFrame:
        """Join jobs to their texts and apply ``to_columns`` to pairs that reach ``min_jaccard``."""
        similarity = self.similarity
        job_nodes_df = jobs_df.select("job", posexplode("nodes").alias("place", "node"))
        node_metadata_df = self.nodes.select(
            "node", "copies", "first.doc_id", "first.key"
        )
        candidates_df = materialize(
            node_metadata_df.join(job_nodes_df.select("node").distinct(), "node")
        )
        keyed_df = self.docs.select(document_key(), sanitized_text())
        texts_df = BloomFilter.of(candidates_df, "key").hits(keyed_df)
        member = struct("place", "node", "copies", "doc_id", "text")
        job_inputs_df = (
            salted_join(
                job_nodes_df,
                candidates_df.join(texts_df.dropDuplicates(["key"]), "key"),
                ["node"],
            )
            .repartition(get_parallelism(self.docs.sparkSession), "job")
            .groupBy("job")
            .agg(sort_array(collect_list(member)).alias("members"))
            .join(jobs_df.select("job", "pairs"), "job")
        )

        def verify_batch(batch: pa.RecordBatch) -> Iterator[dict]:
            for members, packed_pairs in zip(batch["members"], batch["pairs"]):
                shingle_sets = similarity.shingle_sets(members.values.field("text"))
                if packed_pairs.is_valid:
                    pairs = np.frombuffer(packed_pairs.as_buffer(), PAIR_TYPE).reshape(
                        2, -1
                    )
                else:
                    pairs = np.outer([0, 1], np.arange(1, len(shingle_sets)))
                jaccard = exact_jaccard(shingle_sets, pairs)
                if (is_match := jaccard >= min_jaccard).any():
                    yield to_columns(
                        _VerifiedPairs(
                            members.values, pairs[:, is_match], jaccard[is_match]
                        )
                    )

        return map_batches(job_inputs_df, verify_batch, schema)


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate class. See :meth:`JaccardJoin.classes`."""
    return JaccardJoin.of(docs, similarity).classes()


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate class. See :meth:`JaccardJoin.survivors`."""
    return JaccardJoin.of(docs, similarity).survivors()


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's MinHash signature and a 128-bit digest of its shingle set."""

    def hash_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = similarity.shingle_sets(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "key": batch["key"],
            "n_bytes": pc.binary_length(batch["text"]),
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "signature": [similarity.signature(shingles) for shingles in shingle_sets],
        }

    schema = "doc_id long, key binary, n_bytes int, digest binary, signature binary"
    return map_text_batches(
        docs.select("doc_id", document_key(), sanitized_text()), hash_batch, schema
    )


def _summarise_links(found: _VerifiedPairs) -> dict:
    """Return each linked node's count of linked rows and smallest reachable node in this job."""
    nodes, copies = (
        found.members.field(name).to_numpy() for name in ("node", "copies")
    )
    src = found.pairs.ravel()
    dst = found.pairs[::-1].ravel()
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, src, copies[dst])
    roots = nodes.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return {
        "node": nodes[link_counts > 0],
        "root": roots[link_counts > 0],
        "links": link_counts[link_counts > 0],
    }
