"""Exact deduplication by a 128-bit content hash, confirmed by a byte-level comparison.

Only hashes are shuffled to find candidate duplicates. Rows that share a hash are then grouped by
text, so a hash collision never merges different texts. Both steps use map-side aggregation, so even
a very large duplicate group shuffles only one row per task.

Texts are compared byte for byte and never truncated; null text is treated as empty. A row with a
null id is kept only if every id in its group is null. When rows tie on id and text,
``drop_duplicates`` keeps one deterministically, with all its columns. Empty input gives empty
output.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    md5,
    min_by,
    struct,
    unhex,
    when,
)

from tallyflow.llm.bloom import BloomFilter
from tallyflow.llm.documents import row_tiebreaker, text_or_empty, row_struct
from tallyflow.operators.skew import salted_join
from tallyflow.session import materialize

KeepPolicy = Literal["smallest", "largest"]
HashFunction = Callable[[Column], Column]
_KEEP_AGGREGATES = {"smallest": (F.min, min_by), "largest": (F.max, max_by)}


def content_hash(text: Column) -> Column:
    return unhex(md5(text))


def find_duplicate_groups(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    hash_fn: HashFunction = content_hash,
    **extra_cols: Column,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``extra_cols`` for each row.

    ``keep_id`` is the smallest or largest id among rows with the same text, and ``kept`` is true if
    it equals the row's own id. Rows with the same id and text therefore get the same ``kept`` flag.
    ``extra_cols`` are expressions over ``docs`` and are evaluated before any shuffle.
    """
    keep_agg, _ = _KEEP_AGGREGATES[keep]
    payload = struct(
        "doc_id", *(column.alias(name) for name, column in extra_cols.items())
    )
    hashed_df = _with_digest(docs, payload.alias("row"), hash_fn)
    digests_df = materialize(hashed_df.select("digest"))
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    groups_df = materialize(
        _duplicate_digest_filter(digests_df)
        .hits(hashed_df)
        .groupBy("digest", "text")
        .agg(keep_agg("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .select(
            "digest",
            "keep_id",
            "group_size",
            when(has_collision, col("text")).alias("only"),
        )
    )
    if groups_df.filter(isnotnull("only")).isEmpty():
        joined_df = salted_join(
            hashed_df.drop("text"), groups_df, ["digest"], "left", like=digests_df
        )
    else:
        joined_df = salted_join(
            hashed_df, groups_df, ["digest"], "left", like=digests_df
        )
        joined_df = joined_df.filter(isnull("only") | (col("only") == col("text")))

    keep_id = coalesce("keep_id", "doc_id")
    return joined_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        *(col("row")[name].alias(name) for name in extra_cols),
    )


def drop_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", hash_fn: HashFunction = content_hash
) -> DataFrame:
    """Return exactly one row per distinct text, even if ``docs`` has fully identical rows."""
    _, keep_by_agg = _KEEP_AGGREGATES[keep]
    hashed_df = _with_digest(docs, row_struct(), hash_fn)
    duplicate_filter = _duplicate_digest_filter(hashed_df)
    null_id_order = isnull("doc_id") if keep == "smallest" else isnotnull("doc_id")
    kept_row = keep_by_agg(
        "row", struct(null_id_order, "doc_id", row_tiebreaker())
    ).alias("row")
    deduped_df = (
        duplicate_filter.hits(hashed_df).groupBy("digest", "text").agg(kept_row)
    )
    return (
        duplicate_filter.misses(hashed_df)
        .select("row.*")
        .union(deduped_df.select("row.*"))
    )


def _with_digest(docs: DataFrame, payload: Column, hash_fn: HashFunction) -> DataFrame:
    return docs.select(
        payload, "doc_id", text_or_empty(), hash_fn(text_or_empty()).alias("digest")
    )


def _duplicate_digest_filter(hashed_df: DataFrame) -> BloomFilter:
    duplicates_df = hashed_df.groupBy("digest").count().filter(col("count") > 1)
    return BloomFilter.of(materialize(duplicates_df.select("digest")), "digest")
