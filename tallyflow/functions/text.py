"""Decoding, stripping and splitting of Unicode text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    decode,
    encode,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    split,
    transform,
    try_validate_utf8,
)

# All characters with the Unicode White_Space property. Spark's trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Sentence delimiter and word patterns. Java's \w is avoided because it only matches ASCII.
SENTENCE_END_PATTERN = r"[.!]+"
WORD_PATTERN = r"[\p{L}\p{N}_]+"

_REPLACEMENT_CHAR = "\ufffd"
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def sentences(text: Column) -> Column:
    """Split text on runs of ``.`` and ``!`` into stripped, non-empty sentences."""
    return array_remove(transform(split(text, SENTENCE_END_PATTERN), strip), "")


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters, numbers and underscores, preserving order."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def try_decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, or return null if any byte sequence is invalid."""
    return try_validate_utf8(raw.cast("string"))


def decode_utf8_lossy(raw: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid byte sequences."""

    def drop_invalid_bytes(segment: Column) -> Column:
        sanitized = make_valid_utf8(
            encode(segment, _SINGLE_BYTE_CHARSET).cast("string")
        )
        return replace(sanitized, lit(_REPLACEMENT_CHAR), lit(""))

    # Spark replaces invalid bytes with U+FFFD. To preserve U+FFFD characters already in the input,
    # split on them first and rejoin afterwards.
    encoded_replacement = _REPLACEMENT_CHAR.encode().decode(_SINGLE_BYTE_CHARSET)
    segments = split(decode(raw, _SINGLE_BYTE_CHARSET), encoded_replacement)
    return coalesce(
        try_decode_utf8(raw),
        array_join(transform(segments, drop_invalid_bytes), _REPLACEMENT_CHAR),
    )
