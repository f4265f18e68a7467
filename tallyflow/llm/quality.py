"""Quality rules with adaptive thresholds per language and source. No Python runs on executors.

Text metrics are computed row by row, so texts are never shuffled. Each signal is then summarised
per language and source in a DDSketch (Masson, Rim and Lee, 2019): counts in logarithmic buckets,
which merge by addition and give the same quantiles regardless of partitioning. A document is
dropped if a signal falls outside its group's Tukey fence. Unlike a fixed percentile, a fence drops
nothing from a group that has no outliers.

A word is a run of characters other than ASCII whitespace. A null language or source is treated as a
regular group. Duplicate rows are each counted, regardless of their ids. A null text is treated as
empty and fails the base rules, and long texts are not truncated. Empty input produces empty output.
Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    ceil,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    map_from_entries,
    min_by,
    posexplode,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from tallyflow.functions.arrays import bind_once, with_pushdown_barrier
from tallyflow.llm.documents import text_or_empty
from tallyflow.operators.skew import lookup_join
from tallyflow.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
# Quantiles have at most 1% relative error. Values below the minimum are clamped to it.
_BUCKET_RATIO = 1.01 / 0.99
_MIN_SKETCH_VALUE = 1e-4


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts, and whether low or high outliers fail the quality check.

    ``least_spread`` is a floor on the interquartile range. Without it, a single symbol would
    reject a text in a group where most texts have none.
    """

    name: str
    count: str
    per: str
    least_spread: float
    low_is_bad: bool = False
    high_is_bad: bool = True

    def value(self) -> Column:
        return try_divide(self.count, self.per)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.5, low_is_bad=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.04),
    QualitySignal("repeated_lines", "n_dup_lines", "n_lines", 0.15),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.12),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.08),
    QualitySignal("non_letters", "n_non_letters", "word_chars", 0.08),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``base_failed`` and the counts used by the signals.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words inside word trigrams that occur more than once. A text fails the base rules if it has
    fewer than ``MIN_WORDS`` words, or if more than ``MAX_REPEAT_PERCENT`` of them are repeats.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    words_and_lines = with_pushdown_barrier(
        words=array_remove(split(text, f"[{_WHITESPACE_CHARS}]+"), ""),
        lines=F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
        ),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(
            text, lit(rf"[^\p{{L}}{_WHITESPACE_CHARS}\p{{M}}]")
        ),
    }
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return (
        docs.select("doc_id", "lang", "source", text_or_empty())
        .select("*", words_and_lines)
        .select(
            "doc_id",
            "lang",
            "source",
            *(c.cast("long").alias(n) for n, c in counts.items()),
        )
        .withColumn("base_failed", (n_words < MIN_WORDS) | too_repetitive)
    )


def sketch_signals(
    metrics: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Return ``lang, source, signal, bucket, count`` rows for the texts that pass the base rules.

    Sketches are mergeable: the union of two results is the sketch of both corpora.
    """
    buckets = create_map(
        *(c for s in signals for c in (lit(s.name), _log_bucket(s.value())))
    )
    return (
        metrics.filter(~col("base_failed"))
        .select("lang", "source", explode(buckets).alias("signal", "bucket"))
        .groupBy("lang", "source", "signal", "bucket")
        .count()
    )


def adaptive_quartiles(sketches: DataFrame, min_group: int = 50) -> DataFrame:
    """Return ``lang``, ``source`` and ``quartiles``, a map from each signal to ``(lower, upper)``.

    A group with fewer than ``min_group`` texts falls back to the merged sketches of its language,
    or to those of the whole corpus if the language is also too small.
    """
    scopes = {
        "own": _group_key("lang", "source"),
        "language": _group_key("lang"),
        "corpus": _group_key(),
    }
    merged = (
        sketches.withColumn("scope", explode(array(*scopes.values())))
        .groupBy("scope", "signal", "bucket")
        .agg(F.sum("count").alias("count"))
    )
    running_window = Window.partitionBy("scope", "signal").orderBy("bucket")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = merged.withColumns(
        {
            "rank": F.sum("count").over(running_window),
            "texts": F.sum("count").over(total_window),
        }
    )

    def quantile(q: float) -> Column:
        bucket = F.min(when(col("rank") >= q * col("texts"), col("bucket")))
        return 2 * F.pow(lit(_BUCKET_RATIO), bucket) / (_BUCKET_RATIO + 1)

    quartiles = materialize(
        ranked.filter((col("texts") >= min_group) | (col("scope") == scopes["corpus"]))
        .groupBy("scope", "signal")
        .agg(
            struct(quantile(0.25).alias("lower"), quantile(0.75).alias("upper")).alias(
                "range"
            )
        )
        .groupBy("scope")
        .agg(collect_list(struct("signal", "range")).alias("entries"))
    )
    candidates = sketches.select("lang", "source").distinct()
    candidates = candidates.select(
        "*", posexplode(array(*scopes.values())).alias("width", "scope")
    )
    return (
        lookup_join(candidates, quartiles, ["scope"])
        .groupBy("lang", "source")
        .agg(map_from_entries(min_by("entries", "width")).alias("quartiles"))
    )


def evaluate_quality(
    docs: DataFrame,
    iqr_multiplier: float = 3.0,
    min_group: int = 50,
    signals: Sequence[QualitySignal] = SIGNALS,
) -> DataFrame:
    """Return ``doc_id``, ``BASE_COUNTS``, ``base_failed``, ``kept`` and ``faults`` per input row.

    ``faults`` lists the signals more than ``iqr_multiplier`` interquartile ranges outside the
    quartiles of the document's group; a value exactly on the threshold passes. A document is kept
    if it passes the base rules and has no faults, so an empty document is never kept.
    """
    metrics = materialize(compute_text_metrics(docs))
    group_key = _group_key("lang", "source").alias("group")
    quartiles = adaptive_quartiles(sketch_signals(metrics, signals), min_group)
    joined = lookup_join(
        metrics.select("*", group_key),
        quartiles.select(group_key, "quartiles"),
        ["group"],
        "left",
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        lower, upper = (
            col("quartiles")[signal.name][bound] for bound in ("lower", "upper")
        )
        margin = iqr_multiplier * greatest(upper - lower, lit(signal.least_spread))
        too_low = lit(signal.low_is_bad) & (signal.value() < lower - margin)
        too_high = lit(signal.high_is_bad) & (signal.value() > upper + margin)
        return when(too_low | too_high, signal.name)

    failed_signals = array_compact(array(*map(flag_outlier, signals)))
    passed = ~col("base_failed") & (size(failed_signals) == 0)
    return joined.select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        passed.alias("kept"),
        failed_signals.alias("faults"),
    )


def _group_key(*columns: str) -> Column:
    """Build a group's join key, which is non-null even if its language or source is null."""
    return to_json(array(lit(""), *columns))


def _log_bucket(value: Column) -> Column:
    return ceil(log(greatest(value, lit(_MIN_SKETCH_VALUE))) / math.log(_BUCKET_RATIO))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram, in O(n log n) time.

    Each n-gram is packed into a long, with its hash in the high bits and its position in the low
    bits. Sorting these finds the few candidate duplicates, and only those are then sorted and
    compared by their words.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_WINDOW_WORDS)]

    def pack_ngram(start: Column) -> Column:
        return shiftleft(F.hash(*ngram_at(start)).cast("long"), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    def covered_positions(ngram: Column) -> Column:
        return sequence(ngram["start"], ngram["start"] + (_WINDOW_WORDS - 1))

    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    candidates = _filter_duplicated(
        transform(starts, pack_ngram), lambda item: shiftright(item, 32)
    )
    duplicates = _filter_duplicated(
        transform(candidates, unpack_ngram), lambda item: item["words"]
    )
    positions = array_distinct(flatten(transform(duplicates, covered_positions)))
    return when(size(words) > _WINDOW_WORDS, size(positions)).otherwise(0)


def _filter_duplicated(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind_once(sort_array(items), keep_duplicates)
