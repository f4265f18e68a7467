"""Typed access to the top-level members of JSON messages.

Members are read as variants, which distinguish a missing key (SQL null) from an explicit ``null``
and a string from a number. The consumers' rules depend on both distinctions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    lit,
    ltrim,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomised because a producer that knew the sentinel could forge the end of a payload.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"
_JSON_WHITESPACE = " \t\r\n"


def parse_document(text: Column, keys: Iterable[str]) -> Column:
    """Parse ``text`` for use with :func:`is_object` and, for any of ``keys``, :func:`member`."""
    # Spark stops parsing after the first value, so append a sentinel to detect trailing content.
    wrapped = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":1}}]'))
    # try_parse_json is fast but rejects duplicate keys. The slower from_json fallback keeps the
    # last value, as most producers expect.
    schema = f"array<struct<{', '.join(f'`{key}`: variant' for key in (*keys, _END_SENTINEL))}>>"
    deduplicated = to_json(from_json(wrapped, schema, _STRICT_JSON_OPTIONS))
    parsed = coalesce(try_parse_json(wrapped), try_parse_json(deduplicated))
    return when(ltrim(text, lit(_JSON_WHITESPACE)).startswith("{"), parsed)


def is_object(document: Column) -> Column:
    """Return whether the parsed text was exactly one JSON object."""
    sentinel = try_variant_get(document, f"$[1].{_END_SENTINEL}", "variant")
    extra_element = try_variant_get(document, "$[2]", "variant")
    return sentinel.isNotNull() & extra_element.isNull()


def member(document: Column, key: str) -> Column:
    """Return the top-level member for the case-sensitive ``key``, or null if it is missing."""
    return try_variant_get(document, f"$[0].{key}", "variant")


def as_text(value: Column) -> Column:
    """Cast a member of any type to a string. Return null if it is missing or JSON ``null``."""
    return value.try_cast("string")


def as_string(value: Column) -> Column:
    """Return the member if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", as_text(value))
