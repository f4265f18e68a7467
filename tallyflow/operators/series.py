"""Window functions over series that are too large for a single task.

A standard window shuffles all rows of a key to one task. Here, a series larger than one slice (the
target row count per task) is range-partitioned at split points sampled from its own sort order, so
bursts and tied timestamps are distributed as evenly as uniform data. Each measure is computed per
slice and then adjusted by a *carry*: an aggregate of the other slices in the same series. All
carries for one step are computed in a single extra pass over the split series, and the carry table
has at most two rows per split point, regardless of data size. Results match a standard window.

    SlicedSeries.of(df, ["device_id"], ["read_at", "reading_id"]).add(row_no=row_number()).to_df()
"""

from __future__ import annotations

import itertools
import json
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    from_json,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    rand,
    reverse,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, IntegralType, StringType

from tallyflow.functions.numbers import sum_or_zero
from tallyflow.operators.skew import SAMPLES_PER_SLICE, query_sample, key_hash
from tallyflow.session import MAX_SLICES, materialize

_SLICE, _POSITION = "_slice", "_position"
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class WindowFrames:
    """Window specs that share the same partition and order columns."""

    partition: Sequence[str]
    order: Sequence[str]

    @cached_property
    def whole(self) -> WindowSpec:
        return self.forward.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    @cached_property
    def forward(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    @cached_property
    def backward(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*map(desc, self.order))

    def from_start(self, upper_bound: int = Window.currentRow) -> WindowSpec:
        return self.forward.rowsBetween(Window.unboundedPreceding, upper_bound)

    def from_end(self, upper_bound: int = Window.currentRow) -> WindowSpec:
        return self.backward.rowsBetween(Window.unboundedPreceding, upper_bound)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four stages so it can be computed across slices.

    Attributes:
        local: Computes the window function within a single slice.
        summary: Computes a slice's partial aggregate, given each row's sort position.
        carry: Computes a slice's carry from the partial aggregates of its series.
        combine: Merges the local value with the carry, which may be null, into the final value.
        reach: If set, only this many trailing rows per slice get a position; the rest get null.
    """

    local: Callable[[WindowFrames], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowFrames], Column]
    combine: Callable[[Column, Column], Column]
    reach: int | None = None


def running_sum(value: Column) -> WindowMeasure:
    """Return the sum of ``value`` through the current row, or 0 before the first non-null value."""
    return WindowMeasure(
        local=lambda frames: coalesce(F.sum(value).over(frames.from_start()), lit(0)),
        summary=lambda position: F.sum(value),
        carry=lambda summary, frames: F.sum(summary).over(frames.from_start(-1)),
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the series as a 64-bit integer."""
    return running_sum(lit(1))


def running_max(value: Column) -> WindowMeasure:
    """Return the maximum of ``value`` up to and including the current row."""
    return WindowMeasure(
        local=lambda frames: F.max(value).over(frames.from_start()),
        summary=lambda position: F.max(value),
        carry=lambda summary, frames: F.max(summary).over(frames.from_start(-1)),
        combine=greatest,
    )


def series_aggregate(
    agg_func: Callable[[Column], Column], value: Column
) -> WindowMeasure:
    """Aggregate ``value`` over the entire series with ``F.sum``, ``F.min`` or ``F.max``."""
    return WindowMeasure(
        local=lambda frames: agg_func(value).over(frames.whole),
        summary=lambda position: agg_func(value),
        carry=lambda summary, frames: agg_func(summary).over(frames.whole),
        combine=lambda local, carry: coalesce(carry, local),
    )


def previous_row(*columns: Column | str) -> WindowMeasure:
    """Return the previous row's ``columns`` as a struct, or null for the first row of a series."""
    row = struct(*columns)
    return WindowMeasure(
        local=lambda frames: lag(row).over(frames.forward),
        summary=lambda position: max_by(row, position),
        carry=lambda summary, frames: lag(summary).over(frames.forward),
        combine=coalesce,
    )


def last_non_null(value: Column) -> WindowMeasure:
    """Return the last non-null ``value`` at or before the current row (forward fill)."""
    return WindowMeasure(
        local=lambda frames: F.last(value, ignorenulls=True).over(frames.from_start()),
        summary=lambda position: max_by(value, when(value.isNotNull(), position)),
        carry=lambda summary, frames: F.last(summary, ignorenulls=True).over(
            frames.from_start(-1)
        ),
        combine=coalesce,
    )


def next_non_null(value: Column) -> WindowMeasure:
    """Return the first non-null ``value`` at or after the current row (backward fill)."""
    return WindowMeasure(
        local=lambda frames: F.last(value, ignorenulls=True).over(frames.from_end()),
        summary=lambda position: min_by(value, when(value.isNotNull(), position)),
        carry=lambda summary, frames: F.last(summary, ignorenulls=True).over(
            frames.from_end(-1)
        ),
        combine=coalesce,
    )


def rolling_sum(value: Column, window_size: int) -> WindowMeasure:
    """Return ``(total, rows)`` for a non-null ``value`` over the trailing ``window_size`` rows.

    The window includes the current row.
    """

    def compute_local(frames: WindowFrames) -> Column:
        total = F.sum(value).over(
            frames.forward.rowsBetween(1 - window_size, Window.currentRow)
        )
        count = least(F.row_number().over(frames.forward), lit(window_size))
        return struct(total.cast("double").alias("total"), count.alias("rows"))

    def collect_tail(position: Column) -> Column:
        entry = struct(position.alias("position"), value.alias("value"))
        return sort_array(collect_list(when(position.isNotNull(), entry)), asc=False)[
            "value"
        ]

    def compute_carry(summary: Column, frames: WindowFrames) -> Column:
        """Return the sums of the last 1, 2, 3, ... values preceding the slice."""
        preceding = collect_list(summary).over(
            frames.forward.rowsBetween(-window_size, -1)
        )
        values = F.slice(flatten(reverse(preceding)), 1, window_size)
        return transform(
            values,
            lambda _, i: aggregate(F.slice(values, 1, i + 1), lit(0.0), operator.add),
        )

    def combine(local: Column, carry: Column) -> Column:
        carry_rows = least(
            window_size - local["rows"], coalesce(array_size(carry), lit(0))
        )
        total = local["total"] + coalesce(get(carry, carry_rows - 1), lit(0.0))
        return struct(total.alias("total"), (local["rows"] + carry_rows).alias("rows"))

    return WindowMeasure(
        compute_local, collect_tail, compute_carry, combine, reach=window_size
    )


@dataclass(frozen=True)
class SlicedSeries:
    """Rows partitioned by ``keys`` and ascending by ``order``, with large groups split into slices.

    Ties in ``order`` are broken arbitrarily. If ``keys`` is empty, all rows belong to a single
    series.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cut_keys: frozenset[int] = frozenset()
    cuts: int = 0
    is_cut: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        short: bool = False,
    ) -> SlicedSeries:
        """Build a series from ``df``, sampling its sort columns to choose split points.

        Set ``short`` to skip sampling when every series is known to be small. ``df`` is evaluated
        more than once and must be deterministic. Materialize it first if it is expensive to
        compute.
        """
        keys, order = tuple(keys), tuple(order)
        positions_df = df.select(*keys, *order)
        splits = [] if short else _choose_split_points(positions_df, keys)
        if not splits:
            return cls(df.withColumn(_SLICE, lit(0)), keys, order)

        split_keys = frozenset(key for key, _ in splits)
        position = when(key_hash(keys).isin(*split_keys), struct(*positions_df.columns))
        points = [point for _, point in splits]
        rows = _with_bisect_index(
            df.withColumn(_POSITION, position), points, operator.le, _SLICE
        )
        has_duplicate_points = len(set(points)) < len(points)
        if has_duplicate_points:
            first, last = col("_first"), col(_SLICE)
            rows = _with_bisect_index(rows, points, operator.lt, "_first")
            rows = rows.withColumn(
                _SLICE, first + (rand() * (last - first + 1)).cast("int")
            )
        rows = rows.select(*df.columns, _SLICE)
        # Tied rows get a random slice, so materialize to keep the assignment stable across reads.
        rows = materialize(rows) if has_duplicate_points else rows
        is_split = key_hash(keys).isin(*split_keys) & _build_key_filter(
            df, keys, points
        )
        return cls(rows, keys, order, split_keys, len(splits), is_split)

    def add(self, **measures: WindowMeasure) -> SlicedSeries:
        """Add one column per measure. Subsequent calls reuse the first call's shuffle."""
        frames = self._frames()
        rows = self.rows.withColumns(
            {name: m.local(frames) for name, m in measures.items()}
        )
        if not self.cuts:
            return replace(self, rows=rows)

        carry = col("_carry")
        combined = {
            name: m.combine(col(name), carry[name]) for name, m in measures.items()
        }
        rows = self._with_carry(rows, self._carry_table(measures)).withColumns(combined)
        return replace(self, rows=rows.drop("_carry"))

    def add_steps(self, columns: Sequence[str], **terms: Column) -> SlicedSeries:
        """Add the ``before`` column and a running sum per term. See :meth:`sum_steps` for terms.

        This needs one carry pass, while :func:`previous_row` then :func:`running_sum` needs two.
        """
        frames, rows = self._frames(), self.rows
        prev_row = lag(struct(*columns)).over(frames.forward)
        sums = {name: running_sum(term).local(frames) for name, term in terms.items()}
        if self.cuts:
            preceding = WindowFrames(self.keys, [_SLICE]).from_start(-1)
            totals = (
                F.sum(_coalesce_zero(col(name)) + _coalesce_zero(term))
                .over(preceding)
                .alias(name)
                for name, term in terms.items()
            )
            carry_df = self._first_steps(columns, terms, only_cut=True)
            carry_df = carry_df.select(*frames.partition, "before", *totals)
            rows = self._with_carry(rows, carry_df)
            carry = col("_carry")
            prev_row = coalesce(prev_row, carry["before"])
            sums = {
                name: local + _coalesce_zero(carry[name])
                for name, local in sums.items()
            }
        result_df = rows.withColumn("before", prev_row).withColumns(sums)
        return replace(self, rows=result_df.drop("_carry"))

    def sum_steps(self, columns: Sequence[str], **terms: Column) -> DataFrame:
        """Sum each of ``terms`` per series, returning 0 when there are no values to sum.

        A term may reference the current row's ``columns`` and ``before``, the struct returned by
        :func:`previous_row`. No carry, and therefore no second scan, is needed: each slice sums all
        rows except its first, which is added after being paired with the previous slice's last row.
        """
        first_rows_df = self._first_steps(columns, terms)
        return first_rows_df.groupBy(*self.keys).agg(
            *(
                (sum_or_zero(name) + sum_or_zero(t)).alias(name)
                for name, t in terms.items()
            )
        )

    def with_columns(self, **columns: Column) -> SlicedSeries:
        """Add or replace columns other than the key and order columns."""
        return replace(self, rows=self.rows.withColumns(columns))

    def settled(self) -> SlicedSeries:
        """Truncate the lineage. Use in loops, where each carry would otherwise double the plan."""
        return replace(self, rows=materialize(self.rows)) if self.cuts else self

    def in_order(self) -> SlicedSeries:
        """Repartition and sort an unkeyed series so it is globally ordered across partitions."""
        rows = self.rows.repartitionById(self.cuts + 1, _SLICE)
        return replace(self, rows=rows.sortWithinPartitions(_SLICE, *self.order))

    def to_df(self) -> DataFrame:
        """Return the rows as a DataFrame, including any added columns."""
        return self.rows.drop(_SLICE)

    def _frames(self) -> WindowFrames:
        return WindowFrames([*self.keys, _SLICE], self.order)

    def _first_steps(
        self, columns: Sequence[str], terms: dict[str, Column], only_cut: bool = False
    ) -> DataFrame:
        """Return each slice's first row, its predecessor (``before``) and sums over the rest."""
        frames = self._frames()
        row = struct(*columns)
        prev_row = col("before")
        is_last = lead(lit(True)).over(frames.forward).isNull()
        rows = self.rows.filter(self.is_cut) if only_cut else self.rows
        summary_df = (
            rows.withColumns(
                {"before": lag(row).over(frames.forward), "_is_last": is_last}
            )
            .groupBy(*frames.partition)
            .agg(
                F.max(when(prev_row.isNull(), row)).alias("_first"),
                F.max(when(col("_is_last"), row)).alias("_last"),
                *(
                    F.sum(when(prev_row.isNotNull(), t)).alias(name)
                    for name, t in terms.items()
                ),
            )
        )
        prev_last = (
            lag("_last").over(WindowFrames(self.keys, [_SLICE]).forward).alias("before")
        )
        return summary_df.select(*frames.partition, *terms, "_first.*", prev_last)

    def _carry_table(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Build the carry table, with one row per slice of each split series."""
        frames = self._frames()
        rows = self.rows.filter(self.is_cut)
        if any(measure.reach for measure in measures.values()):
            rows = rows.withColumn("_from_end", F.row_number().over(frames.backward))

        def summarize(measure: WindowMeasure) -> Column:
            position = struct(*self.order)
            if measure.reach:
                position = when(col("_from_end") <= measure.reach, position)
            return measure.summary(position)

        summary_df = rows.groupBy(*frames.partition).agg(
            *(summarize(measure).alias(name) for name, measure in measures.items())
        )
        slice_frames = WindowFrames(self.keys, [_SLICE])
        carries = (
            m.carry(col(name), slice_frames).alias(name) for name, m in measures.items()
        )
        return summary_df.select(*frames.partition, *carries)

    def _with_carry(self, df: DataFrame, carry_df: DataFrame) -> DataFrame:
        """Broadcast join each slice's row of ``carry_df`` onto ``df`` as the ``_carry`` struct."""
        join_cond = [
            col(n).eqNullSafe(col("_carry")[n]) for n in self._frames().partition
        ]
        struct_df = carry_df.select(struct("*").alias("_carry"))
        return df.join(broadcast(struct_df), join_cond, "left")


def _coalesce_zero(value: Column) -> Column:
    return coalesce(value, lit(0))


def _build_key_filter(df: DataFrame, keys: Sequence[str], points: list[str]) -> Column:
    """Build a pushdown-friendly predicate that string and integer keys occur in ``points``."""
    condition = lit(True)
    positions = list(map(json.loads, points))
    for key in keys:
        values = {position.get(key) for position in positions}
        if (
            isinstance(df.schema[key].dataType, StringType | IntegralType)
            and None not in values
        ):
            condition &= col(key).isin(*sorted(values))
    return condition


def _choose_split_points(
    positions_df: DataFrame, keys: Sequence[str]
) -> list[tuple[int, str]]:
    """Return a ``(key hash, position as JSON)`` split point after each full slice of a series.

    JSON lets values of any type be embedded back into a plan without converting to Python types.
    """

    def sort_and_serialize(sample_df: DataFrame) -> DataFrame:
        max_samples = SAMPLES_PER_SLICE * MAX_SLICES.of(sample_df.sparkSession)
        sorted_df = sample_df.orderBy(*sample_df.columns).limit(max_samples)
        return sorted_df.select(
            key_hash(keys), to_json(struct("*"), _JSON_TIMESTAMP_OPTIONS)
        )

    points = query_sample(positions_df, sort_and_serialize)
    return [
        tuple(point)
        for _, series in itertools.groupby(points, key=operator.itemgetter(0))
        for point in itertools.islice(
            series, SAMPLES_PER_SLICE, None, SAMPLES_PER_SLICE
        )
    ]


def _with_bisect_index(
    df: DataFrame,
    points: list[str],
    compare: Callable[[Column, Column], Column],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the number of sorted ``points`` where ``compare(point, position)`` holds.

    Implemented as a binary search with one projection per level of the search tree.
    """
    level_type = ArrayType(df.schema[_POSITION].dataType)
    node = lit(0)
    for power in reversed(range(len(points).bit_length())):
        level_json = f"[{','.join(points[2**power - 1 :: 2 ** (power + 1)])}]"
        level = from_json(lit(level_json), level_type, _JSON_TIMESTAMP_OPTIONS)
        branch = when(compare(get(level, node), col(_POSITION)), 1).otherwise(0)
        df = df.withColumn(output_col, 2 * node + branch)
        node = col(output_col)
    return df
