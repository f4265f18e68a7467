"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks, and the mixture is a sequence of slots holding one
block each. Block ``i`` of a source with share ``w`` is released at slot ``floor(i / w)`` and is due
before slot ``ceil((i + 1) / w)``. Assigning each slot to the released block with the earliest
deadline keeps every source less than one block from its share in every prefix of the mixture
(Baruah, Cohen, Plaxton and Varvel, 1996).

With integer weights the schedule is periodic, so only one period is computed and each document's
slot is derived from its rank within its source. A short period is broadcast. A long one is computed
on the executors in spans of slots, with the same result. Ranks are computed per hash range, which
distributes a large source across all tasks. A range skewed by duplicates of one row is split
further. The schedule of a long period is shuffled to the ranges that need it, so the slot lookup
does not shuffle the texts.

A null source is treated as a regular source with the key ``None``. Duplicate rows each get their
own position. Deadline ties are broken by the order of the sources in the weights. Ids and texts,
null or not and of any length, only seed the shuffle. Empty input produces an empty mixture, and all
input columns are preserved regardless of their names.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyflow.llm.batches import create_local_df, map_batches
from tallyflow.llm.documents import row_struct
from tallyflow.operators.series import SlicedSeries, running_sum
from tallyflow.operators.skew import lookup_join
from tallyflow.session import MIN_SLICE_ROWS, materialize, get_parallelism

MAX_SOURCES = 50_000
# The longest period that is computed on the driver and broadcast.
MAX_PERIOD = 2 * MAX_SOURCES
_RANGES_PER_TASK = 4
# A span carries over at most one value per stream; this keeps that state small relative to the span.
_SPAN_SLOTS_PER_STREAM = 64
_TURNS_AT_ONCE = 20_000
_RANGE = ["stream", "range", "task"]
_TURNS = "stream int, turn long, release long, deadline long, slot long"


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing sources.

    Attributes:
        weights: integer weight per source, summing to at most the larger of ``MAX_PERIOD`` and
            ``slots``. Sources with a zero or missing weight are excluded, and weights of sources
            without documents are ignored.
        slots: the length of the mixture in blocks. By default it ends when a source is exhausted.
            If it is longer, that source's slots stay empty and the others keep their proportions.
        block_size: documents per block, or units of ``size_column``.
        size_column: an integer column, such as a token count, that the weights apply to. A null
            or negative size counts as 0. A document belongs to the block in which it starts.
    """

    weights: Mapping[str | None, int]
    slots: int | None = None
    block_size: int = 1
    size_column: str | None = None

    def __post_init__(self) -> None:
        parts = self.weights.values()
        if not all(isinstance(part, int) and part >= 0 for part in parts):
            raise ValueError("weights must be whole numbers, 0 or more")
        if sum(parts) > (max_total := max(MAX_PERIOD, self.slots or 0)):
            raise ValueError(f"weights must add up to {max_total} at most")

    def size(self) -> Column:
        size = greatest(self.size_column, lit(0)) if self.size_column else lit(1)
        return size.cast("long").alias("size")


class SlotAssignment(NamedTuple):
    """The position within one period of block number ``turn`` of a stream (an indexed source)."""

    stream: int
    turn: int
    release: int
    deadline: int
    slot: int


def pfair_period(parts: Sequence[int]) -> list[SlotAssignment]:
    """Return one period of the earliest-deadline-first schedule, ordered by slot."""
    return list(_schedule_span(parts, range(sum(parts)), ()))


def pfair_table(spark: SparkSession, parts: Mapping[int, int]) -> DataFrame:
    """Compute :func:`pfair_period` in parallel spans, given each stream's weight in ``parts``.

    A span depends on earlier spans only through their backlog of pending blocks. The first pass
    finds each span's minimum queue lengths, which determine that backlog; the second assigns slots.
    """
    streams = np.array(list(parts))
    weights = list(parts.values())
    period = sum(parts.values())
    span_size = max(MIN_SLICE_ROWS.of(spark), _SPAN_SLOTS_PER_STREAM * len(parts))
    spans = [
        range(start, min(start + span_size, period))
        for start in range(0, period, span_size)
    ]
    num_tasks = min(len(spans), _RANGES_PER_TASK * get_parallelism(spark))

    def measure_queues(batch: pa.RecordBatch) -> Iterator[dict]:
        for span_id in batch["id"].to_pylist():
            yield {
                "id": [span_id],
                "queues": [_min_queue_lengths(weights, spans[span_id])],
            }

    def schedule_spans(batch: pa.RecordBatch) -> Iterator[dict]:
        for span_id, backlog in zip(batch["id"].to_pylist(), batch["left_over"]):
            assignments = _schedule_span(weights, spans[span_id], backlog.as_py())
            while chunk := list(itertools.islice(assignments, _TURNS_AT_ONCE)):
                columns = dict(zip(SlotAssignment._fields, zip(*chunk)))
                yield columns | {"stream": streams.take(columns["stream"])}

    span_ids = spark.range(len(spans), numPartitions=num_tasks)
    queue_stats = (
        map_batches(span_ids, measure_queues, "id long, queues array<int>")
        .toArrow()
        .sort_by("id")
    )
    backlogs = _backlog_per_span(
        weights, spans, (lengths.as_py() for lengths in queue_stats["queues"])
    )
    backlog_df = create_local_df(
        spark, enumerate(backlogs), "id long, left_over array<int>"
    )
    return map_batches(
        backlog_df.repartitionByRange(num_tasks, "id"), schedule_spans, _TURNS
    )


def _schedule_span(
    parts: Sequence[int], span: range, backlog: Iterable[int]
) -> Iterator[SlotAssignment]:
    """Yield the slot assignments in ``span``, given the streams with a block pending at its start."""
    period, ready = sum(parts), []
    next_turns = _released_before(parts, span.start)
    for stream in backlog:
        next_turns[stream] -= 1
    upcoming = sorted(
        (turn * period // parts[s], s, turn) for s, turn in enumerate(next_turns)
    )
    for slot in span:
        while upcoming and upcoming[0][0] <= slot:
            release, stream, turn = heapq.heappop(upcoming)
            deadline = -(-(turn + 1) * period // parts[stream])
            heapq.heappush(ready, (deadline, stream, turn, release))
        deadline, stream, turn, release = heapq.heappop(ready)
        yield SlotAssignment(stream, turn, release, deadline, slot)
        heapq.heappush(
            upcoming, ((turn + 1) * period // parts[stream], stream, turn + 1)
        )


def _released_before(parts: Sequence[int], slot: int) -> list[int]:
    period = sum(parts)
    return [-(-slot * part // period) for part in parts]


def _blocks_due_after(parts: Sequence[int], span: range) -> list[tuple[int, int, int]]:
    """Return ``(release, deadline, stream)`` for blocks released in ``span`` and due after it."""
    period, blocks = sum(parts), []
    for stream, part in enumerate(parts):
        turn = span.stop * part // period
        if (release := turn * period // part) in span:
            blocks.append((release, -(-(turn + 1) * period // part), stream))
    return sorted(blocks)


def _min_queue_lengths(parts: Sequence[int], span: range) -> list[int]:
    """Return the minimum queue length before, between and after :func:`_blocks_due_after` releases.

    Every slot consumes one block, so the queue length depends only on the releases.
    """
    period, releases = sum(parts), []
    start_counts, end_counts = (
        _released_before(parts, slot) for slot in (span.start, span.stop)
    )
    for part, start_turn, end_turn in zip(parts, start_counts, end_counts):
        scaled_offset = start_turn * period - span.start * part
        releases.append(
            (scaled_offset + np.arange(end_turn - start_turn) * period) // part
        )
    deltas = np.bincount(np.concatenate(releases), minlength=len(span)) - 1
    queue_lengths = np.cumsum(np.append(sum(start_counts) - span.start, deltas))
    boundaries = [
        release + 1 - span.start for release, _, _ in _blocks_due_after(parts, span)
    ]
    return np.minimum.reduceat(queue_lengths, [0, *boundaries]).tolist()


def _backlog_per_span(
    parts: Sequence[int], spans: Iterable[range], min_queue_lengths: Iterable[list[int]]
) -> Iterator[np.ndarray]:
    """Yield, for each span, the streams with a block pending at its start.

    A block due after a span is scheduled in it only when no block due within the span is pending.
    Such blocks are therefore dequeued, earliest deadline first, exactly when the queue length drops
    below their count.
    """
    pending: list[tuple[int, int]] = []
    for span, min_lengths in zip(spans, min_queue_lengths):
        yield np.array([stream for _, stream in pending], np.int32)
        pending = sorted(block for block in pending if block[0] > span.stop)
        for released, min_length in zip(
            [None, *_blocks_due_after(parts, span)], min_lengths
        ):
            if released:
                heapq.heappush(pending, released[1:])
            while len(pending) > min_length:
                heapq.heappop(pending)


def tempered_mixture(
    docs: DataFrame,
    exponent: float = 0.5,
    block_size: int = 1,
    size_column: str | None = None,
) -> Mixture:
    """Build a mixture that downsamples large sources and includes the others in full.

    A source ``r`` times as large as the mean source gets ``r ** exponent`` times the mean's weight.
    Each weight is the number of blocks sampled. Raises ValueError beyond ``MAX_SOURCES`` sources.
    """
    mixture = Mixture({}, 0, block_size, size_column)
    totals = docs.select("source", mixture.size()).groupBy("source").sum("size")
    source_sizes = totals.orderBy("source").limit(MAX_SOURCES + 1).collect()
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them first")
    block_counts = {
        source: -(-size // block_size) for source, size in source_sizes if size
    }
    if not block_counts:
        return mixture
    mean = sum(block_counts.values()) / len(block_counts)
    weights = {
        s: min(n, round(mean * (n / mean) ** exponent)) for s, n in block_counts.items()
    }
    return replace(mixture, weights=weights, slots=sum(weights.values()))


def schedule_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return one row per input row, with its position in the mixture.

    The columns are ``doc_id``, ``source``, ``share`` (the source's target), ``block`` (zero-based
    within the source), ``release``, ``deadline``, ``slot`` and ``in_mix``, which is true if the slot
    is before the end of the mixture. Documents from a source with no weight have a null slot.
    """
    scheduled = _assign_slots(
        docs, struct("doc_id", "source").alias("row"), mixture, seed
    )
    return scheduled.select(
        "row.*", "share", "block", "release", "deadline", "slot", "in_mix"
    )


def mix_documents(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return the rows of ``docs`` that are in the mixture, ordered by slot."""
    scheduled = _assign_slots(docs, row_struct(), mixture, seed)
    return scheduled.filter("in_mix").orderBy("slot", "start").select("row.*")


def _assign_slots(
    docs: DataFrame, row: Column, mixture: Mixture, seed: int
) -> DataFrame:
    spark = docs.sparkSession
    source_weights = [
        (source, part) for source, part in mixture.weights.items() if part
    ]
    stream_lookup = create_local_df(
        spark, enumerate(s for s, _ in source_weights), "stream int, name string"
    )
    shuffle_key = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 1).alias(
        "draw"
    )
    range_width = 2**63 // (_RANGES_PER_TASK * get_parallelism(spark))
    rows = (
        docs.select(row, "source", mixture.size(), shuffle_key)
        .join(broadcast(stream_lookup), col("source").eqNullSafe(col("name")), "left")
        .withColumn("stream", coalesce("stream", lit(-1)))
        .withColumn("range", _int_div("draw", range_width))
        .withColumn("task", pmod(F.hash("stream", "range"), get_parallelism(spark)))
    )

    range_aggs = (F.sum("size").alias("size"), count("*").alias("rows"))
    ranges = materialize(rows.groupBy(*_RANGE).agg(*range_aggs))
    stream_aggs = (F.sum(name).alias(name) for name in ("size", "rows"))
    stream_stats = (
        ranges.groupBy("stream")
        .agg(*stream_aggs, F.max("rows").alias("fullest"))
        .collect()
    )
    rows_per_task = max(
        sum(s.rows for s in stream_stats) / get_parallelism(spark),
        MIN_SLICE_ROWS.of(spark),
    )
    is_balanced = all(s.fullest <= rows_per_task for s in stream_stats)
    cumulative_size = F.sum("size").over(Window.partitionBy("stream").orderBy("range"))
    ranges = ranges.withColumn("earlier", cumulative_size - col("size"))
    rows = _with_start_offset(rows, ranges, is_balanced)

    stream_sizes = {s.stream: s.size for s in stream_stats if s.stream >= 0}
    parts = {stream: source_weights[stream][1] for stream in sorted(stream_sizes)}
    period, streams = sum(parts.values()), list(parts)
    weights_df = broadcast(
        create_local_df(spark, parts.items(), "stream int, parts long")
    )
    end_slot = mixture.slots
    join_keys = ["stream", "turn"]
    if period <= MAX_PERIOD:
        assignments = [
            a._replace(stream=streams[a.stream])
            for a in pfair_period(list(parts.values()))
        ]
        schedule_df = broadcast(create_local_df(spark, assignments, _TURNS))
        if end_slot is None:
            block_counts = {
                stream: -(-size // mixture.block_size)
                for stream, size in stream_sizes.items()
            }
            end_slot = _first_empty_slot(assignments, parts, block_counts)
    else:
        # Without the hint, Spark would estimate the size from the few input spans and broadcast it.
        schedule_df = pfair_table(spark, parts).hint("merge")
        if is_balanced:
            required_turns = _explode_turns(
                ranges.join(weights_df, "stream"), mixture.block_size
            )
            schedule_df = _repartition_by_task(
                required_turns.join(schedule_df, join_keys)
            ).hint("merge")
            join_keys = [*_RANGE, "turn"]

    period_start = _int_div("block", col("parts")) * period
    # Rows without a weight match no turn, but a shared join key would skew them into one task.
    turn = coalesce(col("block") % col("parts"), "start")
    return (
        rows.join(weights_df, "stream", "left")
        .withColumn(
            "block", when(isnotnull("parts"), _int_div("start", mixture.block_size))
        )
        .withColumn("turn", turn)
        .join(schedule_df, join_keys, "left")
        .withColumns(
            {name: period_start + col(name) for name in ("release", "deadline", "slot")}
        )
        .withColumn("share", coalesce(try_divide("parts", lit(period)), lit(0.0)))
        .withColumn("in_mix", coalesce(col("slot") < end_slot, lit(False)))
    )


def _first_empty_slot(
    assignments: list[SlotAssignment],
    parts: dict[int, int],
    block_counts: dict[int, int],
) -> int:
    """Return the earliest slot assigned to a stream that has run out of blocks."""
    missing = (
        a for a in assignments if a.turn == block_counts[a.stream] % parts[a.stream]
    )
    slots = (
        block_counts[a.stream] // parts[a.stream] * len(assignments) + a.slot
        for a in missing
    )
    return min(slots, default=0)


def _with_start_offset(
    rows: DataFrame, ranges: DataFrame, is_balanced: bool
) -> DataFrame:
    """Add ``start``, the total size of a row's predecessors in its stream.

    If ``is_balanced``, no range is split further.
    """
    range_offsets = ranges.select(*_RANGE, "earlier")
    size = col("size")
    if is_balanced:
        joined = _repartition_by_task(rows).join(
            _repartition_by_task(range_offsets).hint("shuffle_hash"), _RANGE
        )
    else:
        joined = lookup_join(rows, range_offsets, _RANGE)
    summed = SlicedSeries.of(joined, _RANGE, ["draw"], short=is_balanced).add(
        inside=running_sum(size)
    )
    return summed.to_df().withColumn("start", col("earlier") + col("inside") - size)


def _explode_turns(ranges: DataFrame, block_size: int) -> DataFrame:
    """Explode each range into one row per distinct ``turn`` that its rows can have."""
    first_block = _int_div("earlier", block_size)
    parts = col("parts")
    last_block = least(_int_div("end", block_size), first_block + parts - 1)
    ranges = _repartition_by_task(ranges).withColumn(
        "end", col("earlier") + col("size")
    )
    blocks = ranges.withColumn("block", explode(sequence(first_block, last_block)))
    return blocks.select(*_RANGE, (col("block") % parts).alias("turn"))


def _repartition_by_task(df: DataFrame) -> DataFrame:
    """Repartition by ``task`` so that co-partitioned DataFrames join without another shuffle."""
    return df.repartitionById(get_parallelism(df.sparkSession), "task")


def _int_div(column: str, divisor: Column | int) -> Column:
    return call_function("div", col(column), lit(divisor))
