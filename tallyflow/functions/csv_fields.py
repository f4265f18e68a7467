"""Strict CSV line parsing. ``from_csv`` is avoided because it silently repairs bad quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def parse_csv_fields(line: Column) -> Column:
    """Parse a line into untrimmed fields, or return null if its quoting is malformed.

    Empty fields become null.
    """
    values = transform(raw_csv_fields(line), field_value)
    return transform(values, lambda value: when(value != "", value))


def raw_csv_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    regex_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    fast_path = when(~record.contains('"'), split(record, ","))
    return fast_path.when(record.rlike(_VALID_RECORD_PATTERN), regex_fields)


def field_value(field: Column) -> Column:
    """Unquote a raw field. An empty field becomes null, but ``""`` becomes an empty string."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)
