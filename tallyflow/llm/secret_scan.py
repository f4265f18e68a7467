"""Detect secrets using regex patterns and the estimated guess cost of credential values.

Three base kinds are detected by pattern alone: ``assign`` (a value assigned to a key such as
``password``), ``access`` (a cloud access key id) and ``hex`` (a long hexadecimal number). The
``credential`` kind covers many more contexts, where patterns alone would produce too many false
positives on placeholders and prose. These values are reported only if they are expensive to guess
for an attacker who knows common passwords and the most frequent words in the corpus.

Every row is scanned in full, regardless of its id or any duplicates. Null text is treated as empty.
Empty input produces empty output. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, floor, log2

from tallyflow.llm.batches import map_text_batches, sanitized_text
from tallyflow.llm.guess_cost import (
    MAX_WORD_LENGTH,
    MIN_WORD_LENGTH,
    min_cost_segments,
    total_cost,
)
from tallyflow.session import cached

SECRET_KINDS = ("assign", "access", "hex", "credential")
# Common passwords and placeholders, roughly in the order an attacker would try them.
COMMON_WORDS = """
    password admin secret test changeme example letmein welcome login root pass user guest default
    token key api your here none null true false todo dummy sample demo placeholder redacted hidden
    required optional string value abc abcdef foo bar hello master iloveyou monkey dragon sunshine
    princess football baseball shadow superman hunter trustno spring summer autumn winter
""".split()

# Maps each base kind to (pattern, minimum secret length). The last group captures the secret.
_BASE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]{16,})", 20),
    "hex": ("([0-9a-f]{24,})", 24),
}
_KEY_NAME_PATTERN = "(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|secret).?key)"
# Credential contexts: a quoted or unquoted assignment, a sentence, an HTTP header and a URL.
_CONTEXT_PATTERNS = (
    rf"""{_KEY_NAME_PATTERN}["']?[ \t]*(?:=>|:=|[:=])[ \t]*(?:"([^"\s]+)"|'([^'\s]+)'|["']?([^\s"',;]+))""",
    r"""(?i:pass(?:word|phrase|code) is) +["']?([^\s"']*[^\s"'.,;])""",
    r"(?i:authorization: *(?:bearer|basic)) +([A-Za-z0-9+/_.=~-]+)",
    r"://[^\s:/@]+:([^\s/@]+)@",
)
_ANY_PATTERN = "|".join(
    [*(pattern for pattern, _ in _BASE_PATTERNS.values()), *_CONTEXT_PATTERNS]
)
_SPAN_SCHEMA = (
    "struct<kind: string, start: long, end: long, guesses_log10: double, parts: array<string>, "
    "match_start: long>"
)


def build_corpus_dictionary(docs: DataFrame, size: int = 30_000) -> dict[str, int]:
    """Return 1-based ranks for ``COMMON_WORDS`` followed by the ``size`` most frequent corpus words.

    Frequency ties are broken alphabetically.
    """

    def count_words(batch: pa.RecordBatch) -> dict:
        tokens, counts = (
            pc.ascii_split_whitespace(batch["text"]).values.value_counts().flatten()
        )
        words = pc.ascii_lower(pc.utf8_trim(tokens, ".,;:!?\"'()"))
        lengths = pc.utf8_length(words).to_numpy()
        has_valid_length = (lengths >= MIN_WORD_LENGTH) & (lengths <= MAX_WORD_LENGTH)
        is_valid = pc.and_(pc.utf8_is_alpha(words), has_valid_length)
        return {"word": words.filter(is_valid), "uses": counts.filter(is_valid)}

    counts = map_text_batches(
        docs.select(sanitized_text()), count_words, "word string, uses long"
    )
    with cached(counts.groupBy("word").agg(F.sum("uses").alias("uses"))) as totals:
        # Each task would send its own top-k words, so prune most first with a log2 frequency histogram.
        bucket = floor(log2("uses"))
        histogram = sorted(totals.groupBy(bucket).count().collect(), reverse=True)
        cumulative_counts = itertools.accumulate(
            num_words for _, num_words in histogram
        )
        min_bucket = next(
            (b for (b, _), total in zip(histogram, cumulative_counts) if total >= size),
            0,
        )
        candidates = totals.filter(bucket >= min_bucket)
        top_words = candidates.orderBy(desc("uses"), "word").limit(size).collect()
    words = dict.fromkeys([*COMMON_WORDS, *(row.word for row in top_words)])
    return {word: rank for rank, word in enumerate(words, 1)}


def scan_secrets(
    docs: DataFrame,
    min_guesses_log10: float = 8.0,
    ranks: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return ``doc_id`` and the detected secret ``spans`` for each input row.

    Spans are sorted by start offset, then by ``SECRET_KINDS`` order. Each has a ``kind`` and
    ``start`` and ``end`` offsets in code points (end exclusive), covering the secret but not its
    key. Spans of the same kind do not overlap. Base kinds also have ``match_start``, the offset of
    the full regex match (the key, for ``assign``). A ``credential`` also has its guess cost,
    ``guesses_log10``, and ``parts``, the segment kinds of its minimum-cost segmentation. Empty text
    has no spans. ``ranks`` is the attacker's dictionary and defaults to the result of
    :func:`build_corpus_dictionary`.
    """
    dictionary = build_corpus_dictionary(docs) if ranks is None else dict(ranks)
    ranks_bc = docs.sparkSession.sparkContext.broadcast(dictionary)

    def scan_batch(batch: pa.RecordBatch) -> dict:
        spans = [[] for _ in range(batch.num_rows)]
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(batch["text"], _ANY_PATTERN)
        )
        for row in candidate_rows.to_pylist():
            text = batch["text"][row].as_py()
            matches = [
                *_find_base_spans(text),
                *_find_credential_spans(text, ranks_bc.value, min_guesses_log10),
            ]
            spans[row] = sorted(
                matches,
                key=lambda span: (span["start"], SECRET_KINDS.index(span["kind"])),
            )
        return {"doc_id": batch["doc_id"], "spans": spans}

    texts = docs.select("doc_id", sanitized_text())
    return map_text_batches(
        texts, scan_batch, f"doc_id long, spans array<{_SPAN_SCHEMA}>"
    )


def _find_base_spans(text: str) -> Iterator[dict]:
    for kind, (pattern, min_length) in _BASE_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(match.lastindex)
            if end - start >= min_length:
                yield {
                    "kind": kind,
                    "start": start,
                    "end": end,
                    "match_start": match.start(),
                }


def _find_credential_spans(
    text: str, ranks: Mapping[str, int], min_cost: float
) -> Iterator[dict]:
    for start, end in _find_value_offsets("|".join(_CONTEXT_PATTERNS), text):
        segments = min_cost_segments(text[start:end], ranks)
        if (cost := total_cost(segments)) >= min_cost:
            parts = [segment.kind for segment in segments]
            yield dict(
                kind="credential", start=start, end=end, guesses_log10=cost, parts=parts
            )


def _find_value_offsets(pattern: str, text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span(match.lastindex) for match in re.finditer(pattern, text, re.ASCII)
    )
