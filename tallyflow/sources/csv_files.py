"""Lossless reading and writing of CSV files with a header row.

Quotes are escaped by doubling, and leading and trailing whitespace is preserved. Null is written
as an empty field and the empty string as ``""``.
"""

from __future__ import annotations

import csv
import itertools
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    format_string,
    get,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyflow.functions.arrays import with_pushdown_barrier
from tallyflow.functions.csv_fields import field_value, raw_csv_fields
from tallyflow.session import materialize
from tallyflow.sources.tables import create_literal_df

_DIALECT_OPTIONS = {"header": True, "escape": '"'}
_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Spark reads both empty fields and values equal to nullValue as null. Setting nullValue to a
# Unicode noncharacter keeps "" distinct from null.
_READ_OPTIONS = {"nullValue": "\uffff", "multiLine": True, "mode": "FAILFAST"}
# A quoted field longer than this is treated as an unclosed quote.
_MAX_RECORD_BYTES = 64 * 2**20
_BLOCK_LAYOUT_SCHEMA = "file string, block long, header string, toggled long, width int, columns array<int>"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Overwrite the CSV directory at ``path`` with ``df`` and return the rows read back from it.

    Sort order is preserved across part files in filename order. ``single_file`` coalesces to one
    partition, so use it only for results known to be small.
    """
    output_df = df.coalesce(1) if single_file else df
    output_df.write.mode("overwrite").options(**_DIALECT_OPTIONS, **_WRITE_OPTIONS).csv(
        path
    )
    return df.sparkSession.read.options(**_DIALECT_OPTIONS, **_READ_OPTIONS).csv(
        path, df.schema
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    aliases: Mapping[str, str] | None = None,
    header_column: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory. A malformed record fails the job.

    With a ``schema``, columns are resolved by name against each file's header, ignoring case,
    underscores and order, and extra columns are dropped. A missing or duplicate required column
    raises ValueError, and repeated header rows are skipped. Large files are read in parallel, even
    if they contain multiline fields.

    Without a schema, Spark infers names and types, which takes an extra pass and one task per file.

    Args:
        aliases: mapping from schema column name to an alternative header name.
        header_column: name of an extra column holding the header line of each row's source file.
    """
    if schema is None:
        return spark.read.options(**_DIALECT_OPTIONS, **_READ_OPTIONS).csv(
            path, inferSchema=True
        )
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)

    line = col("line")
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
        (quote_count % 2).alias("toggles"),
    )
    blocks, join_keys = _blocks(lines_df), ["file"]
    has_multiline_records = any(block.toggles for block in blocks)
    if has_multiline_records and any(block.block for block in blocks):
        # Checkpoint because a rescan, e.g. after executor loss, may use different split boundaries.
        lines_df = materialize(lines_df)
        blocks, join_keys = _blocks(lines_df), ["file", "block"]
    layouts_df = create_literal_df(
        spark,
        _scan_block_layouts(blocks, schema.names, aliases or {}),
        _BLOCK_LAYOUT_SCHEMA,
    )
    if join_keys == ["file"]:
        layouts_df = layouts_df.filter(col("block") == 0).drop("block")
    records_df = lines_df.join(broadcast(layouts_df), join_keys)
    if has_multiline_records:
        records_df = _merge_multiline_records(records_df, join_keys)

    header_cols = [col("header").alias(header_column)] if header_column else []
    return (
        records_df.withColumn("line", _strip_carriage_return(line))
        .filter((line != "") & (line != col("header")))
        .select("*", with_pushdown_barrier(fields=raw_csv_fields(line)))
        .select(
            *header_cols, *(_cast_field(schema, index) for index in range(len(schema)))
        )
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _blocks(lines_df: DataFrame) -> list[Row]:
    """Collect one summary row per file split. This is safe: the driver already lists every split."""
    first_line = _strip_carriage_return(min_by("line", "place"))
    blocks_df = lines_df.groupBy("file", "block").agg(
        F.sum("toggles").alias("toggles"),
        F.sum(octet_length("line") + 1).alias("size"),
        when(col("block") == 0, first_line).alias("header"),
    )
    return sorted(blocks_df.collect())


def _scan_block_layouts(
    blocks: list[Row], column_names: list[str], aliases: Mapping[str, str]
) -> Iterator[tuple]:
    """Yield each block's file header, column indices and count of preceding quote-state toggles."""

    def normalize_name(name: str) -> str:
        return name.replace("_", "").casefold()

    for file, (first_block, *other_blocks) in itertools.groupby(
        blocks, key=lambda block: block.file
    ):
        header_names, column_indices = [
            normalize_name(name) for name in next(csv.reader([first_block.header]))
        ], []
        for name in column_names:
            accepted_names = {
                normalize_name(name),
                normalize_name(aliases.get(name, name)),
            }
            matches = [
                index
                for index, header_name in enumerate(header_names)
                if header_name in accepted_names
            ]
            if len(matches) != 1:
                raise ValueError(
                    f"the header of {file} {'repeats' if matches else 'lacks'} {name}"
                )
            column_indices += matches
        toggle_count = quoted_bytes = 0
        for block in (first_block, *other_blocks):
            yield file, block.block, first_block.header, toggle_count, len(
                header_names
            ), column_indices
            quoted_bytes = (
                quoted_bytes + block.size
                if toggle_count % 2 and not block.toggles
                else 0
            )
            toggle_count += block.toggles
            if quoted_bytes > _MAX_RECORD_BYTES:
                break
        if toggle_count % 2:
            raise ValueError(f"{file} has a quote that is not closed")


def _merge_multiline_records(
    lines_df: DataFrame, partition_keys: list[str]
) -> DataFrame:
    """Concatenate the lines from an opening quote to its closing quote into a single record."""
    window = Window.partitionBy(*partition_keys).orderBy("block", "place")
    prior_toggles = col("toggled") + F.sum("toggles").over(window) - col("toggles")
    is_fragment = (col("before") % 2 == 1) | (col("toggles") == 1)
    lines_df = lines_df.withColumn("before", prior_toggles)
    layout_cols = ("file", "header", "width", "columns")
    sorted_fragments = sort_array(collect_list(struct("block", "place", "line")))[
        "line"
    ]
    grouped_fragments = lines_df.filter(is_fragment).groupBy(
        *layout_cols, shiftright("before", 1)
    )
    merged_df = grouped_fragments.agg(array_join(sorted_fragments, "\n").alias("line"))
    return (
        lines_df.filter(~is_fragment)
        .select(*layout_cols, "line")
        .union(merged_df.select(*layout_cols, "line"))
    )


def _cast_field(schema: StructType, index: int) -> Column:
    text = field_value(get("fields", col("columns")[index]))
    value = text.try_cast(schema[index].dataType)
    is_valid = (size("fields") == col("width")) & (value.isNotNull() | text.isNull())
    error_message = format_string("MALFORMED_RECORD in %s: %.200s", "file", "line")
    return (
        when(is_valid, value)
        .otherwise(raise_error(error_message))
        .alias(schema[index].name)
    )
