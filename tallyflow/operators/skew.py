"""Skew-resistant joins for data where a single key holds a large share of the rows.

A *slice* is the target number of rows per task. Hot keys, which exceed one slice, are detected from
a bounded sample, or from exact counts for many-to-many joins. Detection only affects how work is
distributed, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyflow.session import (
    MAX_BROADCAST_ROWS,
    MAX_SLICES,
    MIN_SLICE_ROWS,
    cached,
    materialize,
    get_parallelism,
)

SAMPLES_PER_SLICE = 32
_SLICES_PER_TASK = 4
# Salt grid tiles are hash-partitioned, so this many are needed per task to balance the load.
_TILES_PER_TASK = 64


def query_sample(df: DataFrame, query: Callable[[DataFrame], DataFrame]) -> list[Row]:
    """Run ``query`` on a sample of about ``SAMPLES_PER_SLICE`` rows per slice of ``df``.

    Returns an empty list if ``df`` fits in one slice. A single scan samples enough rows for the
    minimum slice size. That sample is used to estimate the size of ``df``, then downsampled to a
    bounded size on the executors.
    """
    spark = df.sparkSession
    fraction = SAMPLES_PER_SLICE / MIN_SLICE_ROWS.of(spark)
    limit = SAMPLES_PER_SLICE * min(
        _SLICES_PER_TASK * get_parallelism(spark), MAX_SLICES.of(spark)
    )
    with cached(
        df.sample(withReplacement=fraction > 1, fraction=fraction, seed=0)
    ) as sample_df:
        sample_size = sample_df.count()
        if sample_size <= SAMPLES_PER_SLICE:
            return []
        return query(sample_df.sample(min(1.0, limit / sample_size), seed=1)).collect()


def key_hash(keys: Sequence[str]) -> Column:
    """Hash key columns of any type. Collisions are harmless: the keys are just split alike."""
    return xxhash64(lit(0), *keys)


def row_bucket(df: DataFrame, num_buckets: Column | int) -> Column:
    """Assign each row a bucket in ``[0, num_buckets)``.

    Adding the partition ID spreads out identical rows and, unlike a random number, stays
    deterministic across task retries.
    """
    return pmod(
        F.hash(*df.columns).cast("long") + spark_partition_id(), num_buckets
    ).cast("int")


def partial_merge_key(df: DataFrame) -> Column:
    """Return an extra grouping column for merging a key's per-task sketches in two stages."""
    num_groups = math.isqrt(get_parallelism(df.sparkSession)) + 1
    return (spark_partition_id() % num_groups).alias("_merge_group")


@dataclass(frozen=True)
class Salt:
    """An extra join column that distributes each hot key across multiple tasks."""

    keys: tuple[str, ...]
    column: str
    ways: Mapping[int, int]

    @classmethod
    def fit(cls, df: DataFrame, keys: Sequence[str], column: str = "_salt") -> Salt:
        """Detect the keys that exceed one slice of ``df``. There is at most one per slice."""

        def find_hot_keys(sample: DataFrame) -> DataFrame:
            return (
                sample.groupBy(key_hash(keys))
                .count()
                .filter(col("count") > SAMPLES_PER_SLICE)
            )

        counts = query_sample(df.select(*keys), find_hot_keys)
        salt_counts = {
            key: math.ceil(count / SAMPLES_PER_SLICE) for key, count in counts
        }
        return cls(tuple(keys), column, salt_counts)

    @property
    def columns(self) -> list[str]:
        """Salt columns to append to the join keys; empty if there are no hot keys."""
        return [self.column] if self.ways else []

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values."""
        if not self.ways:
            return df
        return df.withColumn(self.column, row_bucket(df, self._ways_of_row()))

    def deal_in_turn(self, df: DataFrame) -> DataFrame:
        """Assign salts round-robin. Unlike :meth:`deal`, exactly balanced even for identical rows.

        This costs a sort within partitions, which keeps the assignment deterministic when a task
        is retried on reordered input.
        """
        if not self.ways:
            return df
        row_index = monotonically_increasing_id() + spark_partition_id()
        sorted_df = df.sortWithinPartitions(key_hash(self.keys), *df.columns)
        return sorted_df.withColumn(
            self.column, (row_index % self._ways_of_row()).cast("int")
        )

    def splits(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return key_hash(self.keys).isin(*self.ways)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if not self.ways:
            return df
        return df.withColumn(
            self.column, explode(sequence(lit(0), self._ways_of_row() - 1))
        )

    def _ways_of_row(self) -> Column:
        salt_counts = map_from_arrays(
            lit(list(self.ways)), lit(list(self.ways.values()))
        )
        return when(self.splits(), salt_counts[key_hash(self.keys)]).otherwise(1)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join to a table with few rows per key, salting hot keys. Supports inner and left join types.

    If given, ``like`` is a cheaper-to-read table with the same keys, used to detect hot keys.
    """
    _require_same_key_types(fact_df, lookup_df, keys)
    salt = Salt.fit(fact_df if like is None else like, keys)
    joined_df = salt.deal(fact_df).join(
        salt.replicate(lookup_df), [*keys, *salt.columns], how
    )
    return joined_df.drop(salt.column)


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow aggregate: broadcast it if its row count is small, otherwise salt."""
    lookup_df = materialize(lookup_df)
    if lookup_df.count() <= MAX_BROADCAST_ROWS.of(fact_df.sparkSession):
        return fact_df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(fact_df, lookup_df, keys, how)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    keep_unmatched: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join where a key may have many rows on either or both sides.

    A key whose *join output* exceeds one slice is salted on both sides, forming a grid of tiles.
    ``like`` can replace ``left`` for hot key detection, as in :func:`salted_join`.
    """
    _require_same_key_types(left, right, keys)
    how = "left" if keep_unmatched else "inner"
    left_salt, right_salt = _build_salt_grid(
        left if like is None else like, right, keys
    )
    salts = [*left_salt.columns, *right_salt.columns]
    if not salts:
        return left.join(right, list(keys), how)

    # An explicit partition count stops Spark from coalescing tiles, which are small until joined.
    partitioning = (get_parallelism(left.sparkSession), *keys, *salts)
    salted_left = right_salt.replicate(left_salt.deal_in_turn(left)).repartition(
        *partitioning
    )
    salted_right = left_salt.replicate(right_salt.deal_in_turn(right)).repartition(
        *partitioning
    )
    joined_df = salted_left.join(
        salted_right.withColumn("_matched", lit(True)), [*keys, *salts], how
    )
    if keep_unmatched and right_salt.ways:
        # A key salted on the right always has matches, even if one of its tiles has none.
        joined_df = joined_df.filter(isnotnull("_matched") | ~right_salt.splits())
    return joined_df.drop("_matched", *salts)


def _build_salt_grid(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[Salt, Salt]:
    """Build salts for both sides from the row counts of the keys with the largest join output."""
    spark = left.sparkSession
    max_tiles = min(_TILES_PER_TASK * get_parallelism(spark), MAX_SLICES.of(spark))
    keys_df = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    counts_df = keys_df.groupBy(*keys).agg(
        count_if("_left").alias("_m"), count_if(~col("_left")).alias("_n")
    )
    has_non_null_keys = ~array_contains(array(*map(isnull, keys)), True)
    fanout = greatest(when(has_non_null_keys, col("_n")), lit(1)).alias("_n")
    sizes_df = counts_df.select(
        key_hash(keys), greatest("_m", lit(1)).alias("_m"), fanout
    )
    pairs = col("_m").cast("double") * col("_n")
    min_rows = MIN_SLICE_ROWS.of(spark)
    hot_keys = (
        sizes_df.filter(pairs > min_rows)
        .orderBy(pairs.desc())
        .limit(max_tiles)
        .collect()
    )

    tile_size = max(min_rows, sum(m * n for _, m, n in hot_keys) / max_tiles)
    left_buckets, right_buckets = {}, {}
    for key, m, n in hot_keys:
        # Square tiles minimize row replication.
        num_tiles = math.ceil(m * n / tile_size)
        left_buckets[key] = max(1, min(round(math.sqrt(num_tiles * m / n)), num_tiles))
        right_buckets[key] = min(math.ceil(num_tiles / left_buckets[key]), n)
    return tuple(
        Salt(
            tuple(keys),
            column,
            {key: count for key, count in buckets.items() if count > 1},
        )
        for column, buckets in (
            ("_left_salt", left_buckets),
            ("_right_salt", right_buckets),
        )
    )


def _require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(f"join key {key} must have the same type on both sides")
