"""Detect noise readings that a restarted writer replayed with new ids and timestamps.

A writer that is catching up stores readings far faster than a device sends them, creating a
*burst*. A replay is the longest prefix of a burst that matches a contiguous run of the same
device's earlier readings (the *source*). Null volumes are wildcards, so runs cannot simply be
compared by hash. Instead, the search uses seed-and-extend matching:

1. Pick a *seed* for each burst: a short window of varied volumes, hashed under every null mask
   the source could have. Only positions that match one of these hashes are source candidates.
2. Compare the earliest candidate first. If it reaches the maximum possible match length, the burst
   is resolved. This handles most replays, and devices stuck on one value, with no pairwise join.
3. For the remaining bursts, pick a new seed from the range ending at the mismatch and compare all
   its candidates. None are skipped, and a seed with many candidates is spread across tiles.

Volumes are compared in fixed-size *pages*, so no task holds an entire device, burst or source run.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    bit_get,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyflow.functions.times import to_micros
from tallyflow.operators.noise import get_time_order_columns
from tallyflow.operators.series import (
    SlicedSeries,
    previous_row,
    row_number,
    running_max,
)
from tallyflow.operators.skew import lookup_join, many_to_many_join, salted_join
from tallyflow.session import materialize

GREATEST_STEP = timedelta(milliseconds=10)
LEAST_LENGTH = 20

_PAGE = 64
_SEED_WIDTH = 6
# The lookahead grows by this factor on each pass for candidates that still match.
_GROWTH = 32
# Sentinel for null or masked volumes, outside the range of any integer volume.
_UNKNOWN = -(2**40)
_BURST = ["device_id", "start", "length"]


def mark_replays(
    readings: DataFrame,
    greatest_step: timedelta = GREATEST_STEP,
    least_length: int = LEAST_LENGTH,
) -> DataFrame:
    """Add ``replay_of`` to each reading: the id of the reading it duplicates, or null.

    Each device's readings are ordered by ``read_at`` and ``reading_id``. A burst is a maximal run
    with no time gap above ``greatest_step``. Its replayed part is the longest prefix, of at least
    ``least_length`` readings, that matches a run located entirely before the burst. Ties go to
    the earliest run, which may itself contain replays.

    Readings without an id are identified by message partition and offset; ``replay_of`` holds both.
    """
    if least_length < 1:
        raise ValueError("least_length must be 1 or more")
    rows = materialize(
        _number_readings(readings, get_time_order_columns(readings), greatest_step)
    )
    bursts = rows.groupBy("device_id", "start").agg(F.count("*").alias("length"))
    bursts = materialize(bursts.filter(least("start", "length") >= least_length))
    sources = _find_best_sources(
        bursts, _build_volume_pages(rows, bursts), least_length
    )

    burst_offset = col("place") - col("start")
    source_position = when(burst_offset < col("matched"), col("source") + burst_offset)
    with_source = lookup_join(rows, sources, ["device_id", "start"], "left")
    with_source = with_source.select("row", "device_id", source_position.alias("place"))
    ids = rows.select("device_id", "place", col("id").alias("replay_of"))
    replays = salted_join(
        with_source.filter(isnotnull("place")), ids, ["device_id", "place"]
    )
    marked = replays.unionByName(
        with_source.filter(isnull("place")), allowMissingColumns=True
    )
    return marked.select("row.*", "replay_of")


def _number_readings(
    readings: DataFrame, order: Sequence[str], greatest_step: timedelta
) -> DataFrame:
    """Return each ``row`` with its ``id``, 0-based device position ``place`` and burst ``start``."""
    gap_micros = to_micros(col("read_at") - col("_before.read_at"))
    continues_burst = gap_micros <= greatest_step // timedelta(microseconds=1)
    position = col("_number") - 1
    series = (
        SlicedSeries.of(readings, ["device_id"], order)
        .add(_number=row_number(), _before=previous_row("read_at"))
        .settled()
        .add(_start=running_max(when(continues_burst, 0).otherwise(position)))
    )
    row = struct(*readings.columns).alias("row")
    reading_id = (col(order[1]) if len(order) == 2 else struct(*order[1:])).alias("id")
    start = col("_start").alias("start")
    return series.to_df().select(
        row, reading_id, "device_id", position.alias("place"), start
    )


def _page_index(place: Column) -> Column:
    return floor(place / _PAGE)


def _build_volume_pages(rows: DataFrame, bursts: DataFrame) -> DataFrame:
    """Collect the ``volumes`` of each ``page`` plus the following page, for devices with bursts."""
    device_rows = lookup_join(
        rows, bursts.select("device_id").distinct(), ["device_id"]
    )
    page = _page_index(col("place"))
    paged = device_rows.withColumn(
        "page", explode(sequence(greatest(page - 1, lit(0)), page))
    )
    entries = sort_array(collect_list(struct("place", "row.volume")))
    return materialize(
        paged.groupBy("device_id", "page").agg(entries["volume"].alias("volumes"))
    )


def _with_volume_slice(
    rows: DataFrame, pages: DataFrame, name: str, place: Column, count: Column
) -> DataFrame:
    """Add array column ``name`` with ``count`` volumes (at most one page) starting at ``place``."""
    joined = salted_join(
        rows.withColumn("page", _page_index(place)), pages, ["device_id", "page"]
    )
    volume_slice = F.slice(
        "volumes", (place % _PAGE + 1).cast("int"), count.cast("int")
    )
    return joined.select(*rows.columns, volume_slice.alias(name))


def _max_match_length() -> Column:
    """Return the maximum match length, given that the source must end before the burst starts."""
    return least("length", col("start") - col("source"))


def _find_best_sources(
    bursts: DataFrame, pages: DataFrame, least_length: int
) -> DataFrame:
    """Return the best ``source`` position and its ``matched`` length for each burst that has one."""
    span = min(least_length, _PAGE)
    source = col("place") - col("offset")

    seeds, positions = _find_seeds_and_positions(
        bursts.withColumn("needed", lit(span)), pages, span
    )
    first_positions = positions.groupBy("device_id", "form").agg(
        F.min("place").alias("place")
    )
    earliest = salted_join(seeds, first_positions, ["device_id", "form"]).groupBy(
        *_BURST
    )
    earliest = earliest.agg(greatest(F.min(source), lit(0)).alias("source"))
    matches = _with_match_length(
        earliest.filter(_max_match_length() >= least_length), pages
    )

    unresolved = matches.filter(col("matched") < _max_match_length())
    if not unresolved.isEmpty():
        required_length = greatest(col("matched") + 1, lit(least_length)).alias(
            "needed"
        )
        seeds, positions = _find_seeds_and_positions(
            unresolved.select(*_BURST, required_length), pages, span
        )
        candidates = many_to_many_join(
            seeds, materialize(positions), ["device_id", "form"]
        )
        candidates = candidates.withColumn("source", source)
        candidates = candidates.filter(
            (col("source") >= 0) & (_max_match_length() >= col("needed"))
        )
        matches = matches.union(_with_match_length(candidates, pages))

    best_source = max_by("source", struct("matched", -col("source"))).alias("source")
    valid_matches = matches.filter(col("matched") >= least_length).groupBy(
        "device_id", "start"
    )
    return valid_matches.agg(best_source, F.max("matched").alias("matched"))


def _find_seeds_and_positions(
    bursts: DataFrame, pages: DataFrame, span: int
) -> tuple[DataFrame, DataFrame]:
    """Return each burst's seed ``offset`` and hashes (``form``), and each ``place`` they occur.

    The seed is the most selective window in the last ``span`` of the burst's first ``needed``
    readings. Its ``shape`` is a bitmask of the non-null volumes; only those are compared.
    """
    width = min(span, _SEED_WIDTH)
    span_offset = col("needed") - span

    def score_window(start: Column) -> Column:
        seed = F.slice("head", start + 1, width)
        non_null = array_compact(seed)
        sort_keys = {
            "known": size(non_null),
            "variety": size(array_distinct(non_null)),
            "late": start,
        }
        return struct(
            *(key.alias(name) for name, key in sort_keys.items()), seed.alias("seed")
        )

    def hash_window(volumes_col: str, start: Column, mask_col: str) -> Column:
        values = (
            when(bit_get(mask_col, lit(i)) == 1, get(volumes_col, start + i))
            for i in range(width)
        )
        return xxhash64("shape", *(coalesce(v, lit(_UNKNOWN)) for v in values)).alias(
            "form"
        )

    burst_slices = _with_volume_slice(
        bursts, pages, "head", col("start") + span_offset, lit(span)
    )
    best_window = array_max(
        transform(sequence(lit(0), lit(span - width)), score_window)
    )
    non_null_mask = sum(
        col("seed")[i].isNotNull().cast("int") * 2**i for i in range(width)
    )
    seeds = materialize(
        burst_slices.select(*bursts.columns, inline(array(best_window)))
        .withColumns({"shape": non_null_mask, "offset": span_offset + col("late")})
        .withColumn("shown", explode(sequence(lit(0), lit(2**width - 1))))
        .filter(col("shown").bitwiseOR(col("shape")) == col("shape"))
        .select(
            *bursts.columns, "offset", "shape", hash_window("seed", lit(0), "shown")
        )
    )

    device_masks = seeds.groupBy("device_id").agg(collect_set("shape").alias("shapes"))
    window_start = col("first")
    positions = (
        lookup_join(pages, device_masks, ["device_id"])
        .withColumn("shape", explode("shapes"))
        .withColumn("first", explode(sequence(lit(0), lit(_PAGE - 1))))
        .filter(window_start + width <= size("volumes"))
        .withColumn("place", col("page") * _PAGE + window_start)
        .select("device_id", "place", hash_window("volumes", window_start, "shape"))
    )
    seed_hashes = seeds.select("device_id", "form").distinct()
    return seeds, lookup_join(positions, seed_hashes, ["device_id", "form"])


def _with_match_length(candidates: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``matched``: the common prefix length of the readings at ``source`` and at ``start``."""
    offset = col("offset")
    stop = col("stop")
    matched = col("matched")
    count = least(lit(_PAGE), stop - offset)
    first_mismatch = array_position(
        zip_with("new", "old", lambda new, old: new != old), True
    )
    match_end = when(first_mismatch > 0, offset + first_mismatch - 1).otherwise(stop)
    can_extend = (matched == stop) & (matched < _max_match_length())

    pending = materialize(candidates.select(*_BURST, "source", lit(0).alias("matched")))
    finished, lookahead = [], _PAGE
    while True:
        chunks = pending.withColumn(
            "stop", least(_max_match_length(), matched + lookahead)
        )
        chunks = chunks.withColumn(
            "offset", explode(sequence(matched, stop - 1, lit(_PAGE)))
        )
        chunks = materialize(
            _with_volume_slice(chunks, pages, "new", col("start") + offset, count)
        )
        chunks = _with_volume_slice(chunks, pages, "old", col("source") + offset, count)
        match_lengths = chunks.groupBy(*_BURST, "source", "stop").agg(
            F.min(match_end).alias("matched")
        )
        match_lengths = materialize(match_lengths)
        finished.append(match_lengths.filter(~can_extend).drop("stop"))
        pending = match_lengths.filter(can_extend)
        lookahead = lookahead * _GROWTH
        if pending.isEmpty():
            return functools.reduce(DataFrame.union, finished)
