"""Sentence splitting, tokenization and word counts for any table with a ``text`` column.

Per-text results are computed within the row and need no shuffle. Only counts across texts are
shuffled, after partial aggregation in each task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_repeat,
    arrays_zip,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from tallyflow.functions.arrays import (
    with_pushdown_barrier,
    count_items,
    count_items_by_appearance,
)
from tallyflow.functions.numbers import percent
from tallyflow.functions.text import sentences, words
from tallyflow.operators.ranking import top_k
from tallyflow.operators.skew import partial_merge_key


def split_sentences(texts: DataFrame, key: str) -> DataFrame:
    """Return ``(key, sentence_no, sentence)`` per sentence, including sentences with no words."""
    exploded = texts.select(
        key, posexplode(sentences(col("text"))).alias("index", "sentence")
    )
    return exploded.select(key, (col("index") + 1).alias("sentence_no"), "sentence")


def tokenize_sentences(texts: DataFrame, key: str) -> DataFrame:
    """Return ``(key, sentence_no, word_no, word)`` for each word occurrence."""
    tokens = posexplode(words(col("sentence"))).alias("index", "word")
    return (
        split_sentences(texts, key)
        .select(key, "sentence_no", tokens)
        .select(key, "sentence_no", (col("index") + 1).alias("word_no"), "word")
    )


def sentence_word_counts(texts: DataFrame, key: str) -> DataFrame:
    """``(key, sentence_no, word, occurrences)``."""
    counts = inline(count_items(words(col("sentence")))).alias("word", "occurrences")
    return split_sentences(texts, key).select(key, "sentence_no", counts)


def text_word_counts(texts: DataFrame, key: str) -> DataFrame:
    """``(key, word, occurrences, first_position)``; positions count a text's words from 1."""
    counts_df = texts.select(key, inline(count_items_by_appearance(words(col("text")))))
    return counts_df.select(
        key, col("item").alias("word"), "occurrences", "first_position"
    )


def stage_report(texts: DataFrame, key: str) -> DataFrame:
    """Report the stages of a word count side by side, with one row per text and ``row_no``.

    The five columns are independent lists, padded to equal length with empty strings: the input
    text, its sentences, each sentence's sorted ``word, count`` pairs, every occurrence grouped by
    word in order of first appearance, and the sorted totals.
    """

    def format_counts(counts: Column) -> Column:
        return transform(counts, lambda x: concat_ws(", ", x["item"], x["occurrences"]))

    text = coalesce("text", lit(""))
    counts = count_items_by_appearance(words(text))
    parsed = with_pushdown_barrier(whole=text, pieces=sentences(text), counts=counts)
    sorted_counts = sort_array(
        transform("counts", lambda x: x.dropFields("first_position"))
    )
    repeats = transform(
        "counts", lambda x: array_repeat(x.item, x.occurrences.cast("int"))
    )
    stages = {
        "input_text": array("whole"),
        "sentence": col("pieces"),
        "sentence_counts": transform(
            "pieces",
            lambda sentence: array_join(
                format_counts(count_items(words(sentence))), ", "
            ),
        ),
        "occurrence": flatten(repeats),
        "word_total": format_counts(sorted_counts),
    }
    zipped = arrays_zip(*(column.alias(name) for name, column in stages.items()))
    cells_df = texts.select(key, parsed).select(
        key, posexplode(zipped).alias("index", "cells")
    )
    return cells_df.select(
        key,
        (col("index") + 1).cast("long").alias("row_no"),
        *(coalesce(col("cells")[name], lit("")).alias(name) for name in stages),
    )


def word_counts(texts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, word, occurrences)`` over all texts of each group."""
    tokens_df = texts.select(*keys, explode(words(col("text"))).alias("word"))
    return tokens_df.groupBy(*keys, "word").agg(count("*").alias("occurrences"))


def compute_word_frequencies(
    texts: DataFrame, keys: Sequence[str] = (), total: bool = False
) -> DataFrame:
    """``(*keys, word, occurrences, texts)``, also counting the texts that hold each word.

    With ``total``, a row with a null word gives all word occurrences and texts of the group.
    Works on streams.
    """
    tokens = col("found")
    index = col("index")
    length = col("length")
    # Emit all of a text's words, then its distinct words, so one aggregation yields both counts.
    entries = concat(
        tokens, array_distinct(tokens), *([array(lit(None))] if total else [])
    )
    exploded = texts.select(
        *keys, with_pushdown_barrier(found=words(col("text")))
    ).select(
        *keys, size(tokens).alias("length"), posexplode(entries).alias("index", "word")
    )
    occurrences = when(col("word").isNull(), length).otherwise(
        (index < length).cast("int")
    )
    return exploded.groupBy(*keys, "word").agg(
        F.sum(occurrences).alias("occurrences"),
        count_if(index >= length).alias("texts"),
    )


def top_words(texts: DataFrame, keys: Sequence[str], k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent words per group, with their share of its total word count."""
    counts_df = compute_word_frequencies(texts, keys, total=True)
    # The total row sorts before every word, so taking k + 1 rows keeps it along with the top k.
    top_df = top_k(
        counts_df, keys, [desc("occurrences"), asc_nulls_first("word")], k + 1
    )
    total = F.max("occurrences").over(Window.partitionBy(*keys))
    return top_df.select(
        *keys,
        (col("place") - 1).alias("place"),
        "word",
        "occurrences",
        "texts",
        percent(col("occurrences"), total).alias("share_pct"),
    ).filter(col("word").isNotNull())


def find_frequent_words(texts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find every word with at least ``min_share`` of all occurrences, using bounded memory.

    Each task builds a frequent-items sketch, and only the sketches are shuffled and merged, in two
    stages. Counts are overestimated by at most ``min_share / 2 * total_words`` and never
    underestimated, so no word with a share below ``min_share / 2`` is reported.
    """
    # A sketch tracking k items has a maximum error of 3.5 / k of the total count.
    max_items = math.ceil(3.5 / (min_share / 2))
    sketches_df = (
        texts.select(explode(words(col("text"))).alias("word"))
        .groupBy(partial_merge_key(texts))
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_items})").alias("sketch"),
            count("*").alias("words"),
        )
    )
    # Group by an always-true condition so empty input yields no rows; the merge needs a sketch.
    merged_df = sketches_df.groupBy(col("words") > 0).agg(
        expr(f"approx_top_k_combine(sketch, {max_items})").alias("sketch"),
        F.sum("words").alias("total_words"),
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {max_items})"))
    return merged_df.select(
        estimates.alias("word", "approx_occurrences"), "total_words"
    ).filter(col("approx_occurrences") / col("total_words") >= min_share)
