"""Counting inside one row, so that per-text results need no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    get,
    inline,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body``.

    An expression used inside an array lambda is evaluated again for every element, which makes
    work on a long text quadratic.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def with_pushdown_barrier(**columns: Column) -> Column:
    """Select ``columns`` so that later filters reuse them instead of repeating their work."""
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def count_items(items: Column) -> Column:
    """The distinct items in ascending order, as an array of ``(item, occurrences)``."""
    return _run_length_encode(sort_array(items), lambda item: item)


def count_items_by_appearance(items: Column) -> Column:
    """The distinct items as they first appear: ``(first_position, item, occurrences)``."""
    placed = transform(
        items, lambda item, i: struct(item.alias("item"), i.alias("index"))
    )
    return sort_array(
        transform(
            _run_length_encode(sort_array(placed), lambda entry: entry["item"]),
            lambda run: struct(
                (run["item"]["index"] + 1).alias("first_position"),
                run["item"]["item"].alias("item"),
                run["occurrences"].alias("occurrences"),
            ),
        )
    )


def _run_length_encode(ordered: Column, key: Callable[[Column], Column]) -> Column:
    """The first element and the length of each run of equal, non-null keys."""

    def starts_of(items: Column) -> Column:
        def start(item: Column, index: Column) -> Column:
            return when(key(item) == key(get(items, index - 1)), -1).otherwise(index)

        return array_remove(transform(items, start), -1)

    def measure(items: Column, starts: Column) -> Column:
        def run(start: Column, index: Column) -> Column:
            end = coalesce(get(starts, index + 1), size(items))
            return struct(
                get(items, start).alias("item"),
                (end - start).cast("long").alias("occurrences"),
            )

        return transform(starts, run)

    return bind_once(
        ordered,
        lambda items: bind_once(starts_of(items), lambda at: measure(items, at)),
    )
