"""Compute exact token counts, encoding large documents in parallel as overlapping chunks.

Tokenization can be wrong near a chunk's boundaries, so adjacent chunks overlap and are spliced at a
*stable* word: a pre-token with the same offsets and ids in both chunks, away from the ends of both.

This guarantees an exact count. A pre-tokenizer scans from left to right and the model encodes each
pre-token independently. The left chunk is correct from its own splice point up to its last few
words, so the stable word is also a word of the full text. From that true word boundary onward, the
right chunk is tokenized like the full text, so it is correct too. If two adjacent chunks share no
stable word, the document is retried with wider overlaps, if necessary until it is a single chunk.

Every row is counted, regardless of its id or any duplicates. Null text is treated as empty. Empty
input produces empty output. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    array_min,
    col,
    count,
    count_if,
    every,
    explode,
    greatest,
    isnull,
    length,
    lit,
    map_keys,
    octet_length,
    sequence,
    try_element_at,
    when,
)

from tallyflow.llm.batches import (
    map_batches,
    map_text_batches,
    sanitized_text,
    to_string_list,
)
from tallyflow.llm.bloom import BloomFilter
from tallyflow.llm.documents import document_key
from tallyflow.llm.tokenizing import encoder_for, broadcast_tokenizer, find_stable_words
from tallyflow.session import materialize, get_parallelism

_WIDENING_FACTOR = 8
_DOCUMENT_COLUMNS = ("key", "doc_id", "n_bytes")
_DOCUMENT_SCHEMA = "key binary, doc_id long, n_bytes long"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` for each input row.

    ``n_tokens`` is the token count of the full text without added special tokens, or 0 for empty
    text. Texts longer than ``chunk_chars`` are split into chunks, each extending ``overlap_chars``
    past its boundaries. Neither setting affects the token count.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError(
            "overlap_chars must be positive and at most half of chunk_chars"
        )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select("doc_id", sanitized_text())
    texts = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    is_long = (col("n_bytes") > chunk_chars) & (length("text") > chunk_chars)
    count_dfs = [_count_single_chunks(texts.filter(~is_long), tokenizer)]

    pending_df = texts.filter(is_long).select("*", document_key())
    while True:
        chunks = _split_into_chunks(pending_df, chunk_chars, overlap_chars)
        merged_df = materialize(
            _merge_chunk_counts(_encode_chunks(chunks, tokenizer, overlap_chars))
        )
        count_dfs.append(
            merged_df.filter("aligned")
            .withColumn("copy", explode(sequence(lit(1), "copies")))
            .select("doc_id", "n_bytes", "n_tokens", "n_chunks")
        )
        failed_keys = merged_df.filter(~col("aligned")).select("key")
        if failed_keys.isEmpty():
            return functools.reduce(DataFrame.unionByName, count_dfs)
        pending_df = materialize(
            BloomFilter.of(failed_keys, "key").hits(pending_df).join(failed_keys, "key")
        )
        overlap_chars *= _WIDENING_FACTOR
        chunk_chars = max(chunk_chars, 4 * overlap_chars)


def _count_single_chunks(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> dict:
        _, offsets = encoder_for(tokenizer.value).ids(batch["text"])
        doc_columns = {name: batch[name] for name in ("doc_id", "n_bytes")}
        return doc_columns | {"n_tokens": np.diff(offsets)}

    counts = map_text_batches(
        texts, count_batch, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts.withColumn("n_chunks", lit(1))


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks, indexed by ``number``.

    Excluding its overlap, a chunk covers ``low`` to ``high``, or to the end if ``high`` is null.
    """

    def split_batch(batch: pa.RecordBatch) -> dict:
        row_indices = []
        chunk_numbers = []
        lows = []
        highs = []
        chunks = []
        for row, text in enumerate(to_string_list(batch["text"])):
            # Keep boundaries far enough from the end of the text to allow a full overlap.
            boundaries = range(0, max(len(text) - overlap, 1), chunk_chars)
            for chunk_number, (low, high) in enumerate(
                itertools.zip_longest(boundaries, boundaries[1:])
            ):
                row_indices.append(row)
                chunk_numbers.append(chunk_number)
                lows.append(low)
                highs.append(high)
                chunks.append(text[max(low - overlap, 0) : high and high + overlap])
        doc_columns = {
            name: batch[name].take(row_indices) for name in _DOCUMENT_COLUMNS
        }
        return doc_columns | {
            "number": chunk_numbers,
            "low": lows,
            "high": highs,
            "text": chunks,
        }

    schema = f"{_DOCUMENT_SCHEMA}, number int, low long, high long, text string"
    num_partitions = get_parallelism(texts.sparkSession)
    return map_text_batches(texts, split_batch, schema).repartition(
        num_partitions, "key", "number"
    )


def _encode_chunks(chunks: DataFrame, tokenizer: Broadcast, overlap: int) -> DataFrame:
    """Return each chunk's token count and the stable words around both of its boundaries."""

    def encode_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        encoder = encoder_for(tokenizer.value)
        # An added token truncated by the end of a chunk is tokenized as ordinary text.
        radius = overlap - encoder.longest_added_token
        columns = {"tokens": [], "head": [], "tail": []}
        for low, high, text in zip(*(batch[name] for name in ("low", "high", "text"))):
            encoding = encoder.with_offsets(text.as_py())
            chunk_start = max(low.as_py() - overlap, 0)
            columns["tokens"].append(len(encoding))
            for side, boundary in (("head", low.as_py()), ("tail", high.as_py())):
                words = (
                    find_stable_words(
                        encoding, chunk_start, boundary - radius, boundary + radius
                    )
                    if boundary
                    else None
                )
                columns[side].append(words)
        yield {name: batch[name] for name in (*_DOCUMENT_COLUMNS, "number")} | columns

    boundary_schema = "head map<long, long>, tail map<long, long>"
    return map_batches(
        chunks,
        encode_batch,
        f"{_DOCUMENT_SCHEMA}, number int, tokens long, {boundary_schema}",
    )


def _merge_chunk_counts(encoded_df: DataFrame) -> DataFrame:
    """Return each document's token count and whether all of its chunks could be ``aligned``.

    Each chunk contributes the tokens between its two splice points. The sum is regrouped by chunk
    boundary (``seam``): the tokens before the stable word in the left chunk minus those before it
    in the right chunk, plus all tokens of the last chunk. This way, no task needs the words of more
    than two chunks at once.
    """
    chunk_number = col("number")
    is_left_chunk = col("seam") == col("number")
    boundaries_df = (
        encoded_df.withColumn(
            "seam", explode(sequence(greatest(chunk_number - 1, lit(0)), chunk_number))
        )
        .groupBy(*_DOCUMENT_COLUMNS, "seam")
        .agg(
            any_value(when(is_left_chunk, col("tail")), True).alias("left"),
            any_value(when(~is_left_chunk, col("head")), True).alias("right"),
            F.max(when(is_left_chunk, col("tokens"))).alias("tokens"),
            count_if(is_left_chunk).alias("copies"),
        )
    )
    stable_word = array_min(array_intersect(map_keys("left"), map_keys("right")))
    token_delta = try_element_at("left", stable_word) - try_element_at(
        "right", stable_word
    )
    partial_count = when(isnull("left"), col("tokens")).otherwise(token_delta)
    return boundaries_df.groupBy(*_DOCUMENT_COLUMNS).agg(
        F.sum(partial_count).alias("n_tokens"),
        count("*").cast("int").alias("n_chunks"),
        every(partial_count.isNotNull()).alias("aligned"),
        F.max("copies").alias("copies"),
    )
