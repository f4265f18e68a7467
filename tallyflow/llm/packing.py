"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., 2024). All pieces are then placed in a
few iterations, each consisting of a few shuffles of narrow rows:

1. New sequences are opened, as many as a lower bound shows the pending pieces need.
2. Pieces and gaps (free space in a sequence) are range-sorted together by descending size.
3. A sweep matches each piece to the smallest fitting gap not claimed by a longer piece. This is
   bracket matching, with gaps as opening and pieces as closing brackets. A running sum gives the
   nesting depth, so pieces competing for a gap are matched by rank without conflicts.
4. Gaps shrink by the size of their pieces, and unmatched pieces carry over to the next iteration.

A gap that fits several of the longest pieces emits one entry (a ``bid``) for each, so short pieces
need no more iterations than long ones. Only counts are collected to the driver, a few per possible
size and per task. A size shared by many pieces or gaps is sorted across several ranges, even if
those pieces all have the same id or a null id.

Every row is packed in full, regardless of its id or of duplicates. A null text is treated as empty.
Empty input produces no pieces. Other document columns are not read; other piece columns are
preserved.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    from_json,
    get,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyflow.llm.batches import (
    create_local_df,
    map_text_batches,
    lengths_to_offsets,
    sanitized_text,
)
from tallyflow.llm.documents import row_struct
from tallyflow.llm.tokenizing import encoder_for, broadcast_tokenizer
from tallyflow.operators.skew import Salt
from tallyflow.session import materialize, get_parallelism

TOKEN_TYPE = np.dtype("<u4")
# While at most this many of the longest pieces fit in a sequence, new sequences are opened only for
# lengths that fit the same number of times.
_FEW_PER_SEQUENCE = 2
_RANGES_PER_TASK = 4


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of ``capacity`` tokens.

    The last piece may be shorter. The columns are ``doc_id``, ``piece`` (zero-based), ``start``
    (the token offset in the document), ``length`` and ``ids``, as bytes of ``TOKEN_TYPE``. An empty
    text produces one piece of length 1.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def split_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = encoder_for(tokenizer.value).ids(batch["text"])
        ids, doc_lengths = (
            np.insert(ids, offsets[1:], end_id).astype(TOKEN_TYPE),
            np.diff(offsets) + 1,
        )
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
        )
        lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": [
                part.tobytes()
                for part in np.split(ids, lengths_to_offsets(lengths)[1:-1])
            ],
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_batches(
        docs.select("doc_id", sanitized_text()), split_batch, schema
    )


def pack_best_fit(
    pieces: DataFrame, capacity: int, tie_break: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to every row of ``pieces``.

    Pieces of equal ``length`` are ordered by a hash of the ``tie_break`` columns. Duplicate rows are
    each placed. Raises ValueError for a length that is null, below 1 or above ``capacity``.
    """
    spark = pieces.sparkSession
    indexed = materialize(
        pieces.drop("sequence_id", "offset").select(
            row_struct(),
            monotonically_increasing_id().alias("id"),
            _tiebreaker(*tie_break),
            col("length").cast("long").alias("size"),
        )
    )
    # Ranges are split on the tiebreaker, so rehash values shared by enough pieces to fill a slice.
    tie = when(Salt.fit(indexed, ["tie"]).splits(), _tiebreaker("id")).otherwise(
        col("tie")
    )
    # The state holds pending pieces and open gaps. A gap's id is its sequence id.
    state = indexed.select(lit(True).alias("is_piece"), "id", tie.alias("tie"), "size")
    placement_dfs = [
        create_local_df(spark, [], "id long, sequence_id long, offset long")
    ]
    num_opened = 0
    while (counts := _counts_by_size(state, capacity))[1].any():
        gaps, waiting = counts
        num_needed = min_sequences_needed(waiting, gaps)
        new_gaps = spark.range(num_opened, num_opened + num_needed)
        new_gaps = new_gaps.select(lit(False), "id", _tiebreaker("id"), lit(capacity))
        num_opened += num_needed
        gaps[capacity] += num_needed
        usable = state.filter(col("size") >= int(np.flatnonzero(waiting)[0]))
        step_df = materialize(_step(usable.union(new_gaps), waiting, gaps))
        placement_dfs.append(
            step_df.filter(isnotnull("offset")).select("id", "sequence_id", "offset")
        )
        state = step_df.filter(isnull("offset")).select(*state.columns)

    placements = functools.reduce(DataFrame.union, placement_dfs)
    return indexed.join(placements, "id").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids`` as bytes, and the piece ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    lengths = col("parts.length").alias("lengths")
    return sequences.select("sequence_id", concatenated_ids.alias("ids"), lengths)


def min_sequences_needed(waiting: np.ndarray, gaps: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, given piece and gap counts by size.

    For every size, the pieces at least that long must fit, by volume and by count, into the gaps at
    least that large plus the new sequences. This guarantees that the longest pieces are placed.
    """
    sizes = np.arange(len(waiting))
    capacity = len(waiting) - 1
    lengths = np.flatnonzero(waiting)
    per_sequence = capacity // lengths[-1]
    if per_sequence <= _FEW_PER_SEQUENCE:
        lengths = lengths[capacity // lengths == per_sequence]

    def suffix_sum(counts: np.ndarray) -> np.ndarray:
        return np.cumsum(counts[::-1])[::-1]

    larger_gaps = suffix_sum(gaps)
    free_slots = np.array([larger_gaps[length::length].sum() for length in lengths])
    count_bound = -(
        (free_slots - suffix_sum(waiting)[lengths]) // (capacity // lengths)
    )
    volume_bound = -(suffix_sum((gaps - waiting) * sizes)[lengths] // capacity)
    return int(max(count_bound.max(), volume_bound.max(), 0))


def _counts_by_size(state: DataFrame, capacity: int) -> np.ndarray:
    """Count the gaps (first row) and pieces (second row) of each size."""
    size = when(col("size").between(1, capacity), col("size")).otherwise(0)
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_piece, size_value, count in (
        state.groupBy("is_piece", size).count().collect()
    ):
        counts[int(is_piece), size_value] = count
    if counts[1, 0]:
        raise ValueError(f"{counts[1, 0]} pieces have no length from 1 to {capacity}")
    counts[0, 0] = 0
    return counts


def _tiebreaker(*columns: str) -> Column:
    """Hash ``columns`` to a deterministic value in [0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 16) / 2**48).alias("tie")


def _with_depth(entries: DataFrame, counts: np.ndarray) -> DataFrame:
    """Add ``depth``, the running count of gaps minus pieces, given approximate counts per bid."""
    spark = entries.sparkSession
    num_buckets = np.ceil(
        counts * _RANGES_PER_TASK * get_parallelism(spark) / counts.sum()
    ).astype(int)
    num_buckets = get(
        from_json(lit(str(num_buckets.tolist())), "array<int>"), col("bid").cast("int")
    )
    bucketed = entries.withColumn("part", floor(col("tie") * num_buckets))
    keys = ["order", "is_piece", "part"]
    sign = when(col("is_piece"), -1).otherwise(1)

    totals = sorted(bucketed.groupBy(*keys).agg(F.sum(sign)).collect())
    depths = itertools.accumulate((row[-1] for row in totals), initial=0)
    start_depths = ((*row[:-1], depth) for row, depth in zip(totals, depths))
    start_depths = create_local_df(
        spark, start_depths, "order long, is_piece boolean, part long, start long"
    )
    rank_in_bucket = row_number().over(Window.partitionBy(*keys).orderBy("tie", "id"))
    depth = col("start") + sign * rank_in_bucket
    return bucketed.join(broadcast(start_depths), keys).withColumn("depth", depth)


def _step(state: DataFrame, waiting: np.ndarray, gaps: np.ndarray) -> DataFrame:
    """Run one sweep and return the state, with ``sequence_id`` and ``offset`` on placed pieces."""
    capacity = len(waiting) - 1
    max_length = int(np.flatnonzero(waiting)[-1])
    is_piece = col("is_piece")
    size = col("size")
    gap_size = col("gap.size")
    bids = sequence(size, least(size, lit(max_length)), lit(-max_length))
    entries = state.withColumn("bid", explode(bids)).withColumn("order", -col("bid"))
    gap_bid_counts = [
        gaps[bid::max_length].sum() if bid >= max_length else n
        for bid, n in enumerate(gaps)
    ]
    depth_df = _with_depth(entries, np.maximum(waiting, gap_bid_counts))

    # At a given depth, gaps and pieces alternate, and there is at most one of each per size.
    depth_window = Window.partitionBy(col("depth") + is_piece.cast("int")).orderBy(
        "order", "is_piece"
    )
    entry = struct("id", "size")
    matched = depth_df.withColumn(
        "gap", when(is_piece, lag(entry).over(depth_window)).otherwise(entry)
    )

    # Each unmatched piece gets its own window partition. A gap sorts after its pieces.
    sequence_window = Window.partitionBy(coalesce("gap.id", -1 - col("id")))
    fill_window = sequence_window.orderBy(is_piece.desc(), "order", "tie", "id")
    used_size = F.sum(when(is_piece, size).otherwise(0)).over(fill_window)
    return matched.filter(col("bid") == size).select(
        "is_piece",
        "id",
        "tie",
        when(is_piece, size).otherwise(gap_size - used_size).alias("size"),
        col("gap.id").alias("sequence_id"),
        when(is_piece, capacity - gap_size + used_size - size).alias("offset"),
    )
