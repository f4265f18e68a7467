"""Validation, schema inference and upserts for CSV deliveries of the movie datasets.

A delivery is a table of ``(file_name, line_no, dataset, line)``, where line 1 is a file's header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    get,
    isnull,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
)

from tallyflow.functions.arrays import with_pushdown_barrier
from tallyflow.functions.csv_fields import parse_csv_fields
from tallyflow.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_decimal,
    parse_long,
)
from tallyflow.operators.ratings import USER_MOVIE_KEY, RATING_SCALE
from tallyflow.operators.skew import salted_join

# The fields of each dataset, in file order.
LAYOUTS = {
    "ratings": ("user_id", "movie_id", "rating", "epoch"),
    "tags": ("user_id", "movie_id", "tag", "epoch"),
    "movies": ("movie_id", "title", "genres"),
    "links": ("movie_id", "external_id"),
}
_NUMERIC_PARSERS = {
    "user_id": parse_long,
    "movie_id": parse_long,
    "rating": parse_decimal,
    "epoch": parse_long,
}


def validate_lines(
    lines: DataFrame, datasets: Sequence[str] = tuple(LAYOUTS)
) -> DataFrame:
    """Parse each non-empty data line into typed fields and add a rejection ``reason``, null if valid.

    The reason is the first failed check: ``bad_shape`` (malformed quoting, wrong field count, or a
    dataset not in ``datasets``), ``bad_type`` or ``bad_range``. Empty fields become null and pass
    validation.
    """

    def lookup_by_dataset(mapping: dict[str, int]) -> Column:
        return coalesce(
            *(when(col("dataset") == name, n) for name, n in mapping.items())
        )

    def get_raw_field(field: str) -> Column:
        positions = {
            name: layout.index(field)
            for name, layout in layouts.items()
            if field in layout
        }
        return get("_fields", lookup_by_dataset(positions))

    layouts = {name: LAYOUTS[name] for name in datasets}
    raw_fields = {
        field: get_raw_field(field) for layout in layouts.values() for field in layout
    }
    numeric_fields = {
        name: parse(raw_fields[name])
        for name, parse in _NUMERIC_PARSERS.items()
        if name in raw_fields
    }
    expected_field_count = lookup_by_dataset(
        {name: len(layout) for name, layout in layouts.items()}
    )
    parse_failures = array(
        *(raw_fields[name].isNotNull() & isnull(name) for name in numeric_fields)
    )
    out_of_range = (
        ~col("rating").between(*RATING_SCALE) if "rating" in raw_fields else lit(False)
    )
    reason = (
        when(coalesce(size("_fields") != expected_field_count, lit(True)), "bad_shape")
        .when(array_contains(parse_failures, True), "bad_type")
        .when(out_of_range, "bad_range")
    )
    return (
        lines.filter((col("line_no") > 1) & (col("line") != ""))
        .select("*", with_pushdown_barrier(_fields=parse_csv_fields(col("line"))))
        .select("*", with_pushdown_barrier(**{**raw_fields, **numeric_fields}))
        .withColumn("reason", reason)
        .drop("_fields")
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's column names and types (integer, double or string) from all its lines.

    Repeated headers and lines whose field count differs from the header's are ignored.
    """
    line, field = col("line"), col("field")
    headers = lines.filter((col("line_no") == 1) & (line != "")).select(
        "file_name", line.alias("header"), parse_csv_fields(line).alias("names")
    )
    # Keep the header line, without counting it as data, so header-only files still report columns.
    cells = (
        salted_join(lines.select("file_name", "line"), headers, ["file_name"])
        .select("*", with_pushdown_barrier(fields=parse_csv_fields(line)))
        .filter(size("fields") == size("names"))
        .select("*", posexplode("fields").alias("index", "field"))
    )
    has_value = field.isNotNull() & (line != col("header"))
    type_rank = (
        when(field.rlike(INTEGER_PATTERN), 0)
        .when(field.rlike(DECIMAL_PATTERN), 1)
        .otherwise(2)
    )
    widest_type_rank = coalesce(F.max(when(has_value, type_rank)), lit(2))
    return cells.groupBy(
        "file_name",
        (col("index") + 1).alias("column_no"),
        coalesce(get("names", "index"), lit("")).alias("column_name"),
    ).agg(
        count_if(has_value).alias("filled"),
        get(lit(["integer", "double", "string"]), widest_type_rank).alias(
            "inferred_type"
        ),
    )


def _require_fields(df: DataFrame, *fields: str) -> DataFrame:
    has_missing_field = array_contains(array(*map(isnull, fields)), True)
    return df.withColumn(
        "reason", coalesce("reason", when(has_missing_field, "missing_field"))
    )


def parse_delivered_ratings(lines: DataFrame) -> DataFrame:
    """Parse a delivery's ratings, setting ``reason`` on rows that cannot be merged."""
    validated_df = parse_delivered_dataset(lines, "ratings").withColumnRenamed(
        "epoch", "rating_epoch"
    )
    return _require_fields(validated_df, *USER_MOVIE_KEY, "rating")


def validate_stored_ratings(stored_df: DataFrame) -> DataFrame:
    """Validate stored ratings with the same rules as delivered ones, adding a ``reason``."""
    range_error = when(~col("rating").between(*RATING_SCALE), "bad_range")
    return _require_fields(
        stored_df.withColumn("reason", range_error), *USER_MOVIE_KEY, "rating"
    )


def merge_ratings(candidates: DataFrame) -> DataFrame:
    """Upsert ratings, keeping the latest valid one per user and movie, or the higher one on ties.

    Candidates with a null ``file_name`` are the stored rows. ``outcome`` is ``inserted``,
    ``updated`` or ``kept``, relative to the latest valid stored rating.
    """
    version = struct("rating_epoch", "rating")
    versions = (
        candidates.filter(isnull("reason"))
        .groupBy(*USER_MOVIE_KEY)
        .agg(
            F.max(version).alias("new"),
            F.max(when(isnull("file_name"), version)).alias("old"),
        )
    )
    return versions.select(
        *USER_MOVIE_KEY, "new.rating", "new.rating_epoch", _merge_outcome()
    )


def parse_delivered_dataset(lines: DataFrame, dataset: str) -> DataFrame:
    """Parse and validate the lines of one dataset."""
    return validate_lines(lines.filter(col("dataset") == dataset), [dataset]).drop(
        "dataset"
    )


def parse_delivered_by_movie(lines: DataFrame, dataset: str) -> DataFrame:
    """Parse a delivery's ``movies`` or ``links``, setting ``reason`` on rows that cannot be merged."""
    return _require_fields(parse_delivered_dataset(lines, dataset), "movie_id")


def merge_by_movie(candidates: DataFrame, dataset: str) -> DataFrame:
    """Upsert by ``movie_id``, keeping the last valid line by file name and line number.

    Candidates with a null ``file_name`` are the stored rows, which are retained if no valid line
    replaces them. ``outcome`` is ``inserted``, ``updated`` or ``kept``.
    """
    version = struct(*LAYOUTS[dataset][1:])
    versions = (
        candidates.filter(isnull("reason"))
        .groupBy("movie_id")
        .agg(
            max_by(version, struct("file_name", "line_no")).alias("new"),
            F.max(when(isnull("file_name"), version)).alias("old"),
        )
    )
    return versions.select("movie_id", "new.*", _merge_outcome())


def _merge_outcome() -> Column:
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted").when(old == new, "kept").otherwise("updated")
    )
    return outcome.alias("outcome")
