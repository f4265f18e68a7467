"""Window calculations on a sliced series match a plain Python loop over the sorted rows."""

import itertools

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from tallyflow.operators.series import (
    SlicedSeries,
    last_non_null,
    next_non_null,
    series_aggregate,
    previous_row,
    row_number,
    running_max,
    running_sum,
    rolling_sum,
)
from tests.support import assert_rows_equal, at, column, table

pytestmark = pytest.mark.usefixtures("tiny_slices")

ENTRIES = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "", None]), st.none() | st.integers(-9, 9)
    ),
    min_size=20,
    max_size=80,
)


def max_slice_size(series):
    return (
        series.rows.groupBy(*series.keys, "_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(ENTRIES)
def test_window_calculations_match_python_reference(spark, entries):
    records = [(key, position, value) for position, (key, value) in enumerate(entries)]
    value = col("value")
    result = (
        SlicedSeries.of(
            table(spark, "key string, at int, value int", records), ["key"], ["at"]
        )
        .add(
            number=row_number(),
            so_far=running_sum(value),
            highest_yet=running_max(value),
            highest=series_aggregate(F.max, value),
            before=previous_row("value"),
            last=last_non_null(value),
            next=next_non_null(value),
        )
        .add(recent=rolling_sum(col("at"), 7))
    )

    expected = []
    for key in {key for key, _ in entries}:
        series = [record for record in records if record[0] == key]
        for index, record in enumerate(series):
            earlier = [v for _, _, v in series[: index + 1] if v is not None]
            later = [v for _, _, v in series[index:] if v is not None]
            window = [position for _, position, _ in series[: index + 1]][-7:]
            maxima = (
                max(values, default=None) for values in (earlier, earlier + later)
            )
            metrics = (index + 1, sum(earlier), *maxima)
            previous = (series[index - 1][2],) if index else None
            nearest = (earlier[-1] if earlier else None, later[0] if later else None)
            expected.append(
                (*record, *metrics, previous, *nearest, (sum(window), len(window)))
            )
    assert_rows_equal(result.to_df().collect(), expected)


def test_sum_steps_counts_each_step_once_across_slice_boundaries(spark):
    squares_df = spark.range(1000).withColumn("value", col("id") * col("id"))
    sums_df = SlicedSeries.of(squares_df, [], ["id"]).sum_steps(
        ["value"],
        rows=lit(1),
        firsts=isnull("before").cast("int"),
        rise=col("value") - col("before.value"),
    )
    assert sums_df.first() == (1000, 1, 999**2)


def test_add_steps_accumulates_across_slice_boundaries(spark):
    squares_df = spark.range(1000).withColumn("value", col("id") * col("id"))
    key = when(col("id") >= 997, "short")
    series = SlicedSeries.of(squares_df.withColumn("key", key), ["key"], ["id"])
    result_df = series.add_steps(
        ["value"], rise=col("value") - col("before.value")
    ).to_df()
    assert column(result_df, "rise", by="id") == [
        i**2 - 997**2 * (i >= 997) for i in range(1000)
    ]


def test_tied_timestamps_are_sliced_by_remaining_order_columns(spark):
    tied_df = spark.range(4000).withColumns({"key": lit("hot"), "time": lit(7)})
    series = SlicedSeries.of(tied_df, ["key"], ["time", "id"])
    assert max_slice_size(series) < 400
    assert column(series.add(n=row_number()).to_df(), "n", by="id") == list(
        range(1, 4001)
    )


def test_duplicate_rows_are_split_across_slices_with_unique_row_numbers(spark):
    position = when(col("id").between(1000, 2999), 1000).otherwise(col("id"))
    series = SlicedSeries.of(spark.range(4000).select(position.alias("at")), [], ["at"])
    assert max_slice_size(series) < 400
    numbered_rows = sorted(series.add(n=row_number()).to_df().collect())
    assert [row.n for row in numbered_rows] == list(range(1, 4001))


def test_short_series_are_not_sliced(spark):
    key = when(col("id") < 2000, -1).otherwise(col("id") % 500)
    series = SlicedSeries.of(spark.range(6000).withColumn("key", key), ["key"], ["id"])
    assert len(series.cut_keys) == 1


def test_slice_boundaries_have_microsecond_precision(spark):
    times_df = table(
        spark, "time timestamp_ntz", [(at(microseconds=i),) for i in range(900)]
    )
    assert max_slice_size(SlicedSeries.of(times_df, [], ["time"])) < 100


def test_in_order_sorts_rows_across_partitions(spark):
    unsorted_df = spark.range(500).select((col("id") * 7 % 500).alias("at"))
    sorted_df = (
        SlicedSeries.of(unsorted_df, [], ["at"]).in_order().add(n=row_number()).to_df()
    )
    assert [tuple(row) for row in sorted_df.collect()] == list(
        zip(range(500), itertools.count(1))
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        SlicedSeries.of(spark.range(0), [], ["id"]).add(n=row_number()).to_df().count()
        == 0
    )
