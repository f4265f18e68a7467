"""Test secret scanning. All passwords, keys and tokens in this module are fake."""

import functools
import random
import re
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyflow.llm.guess_cost import (
    SEGMENT_COST,
    character_cost,
    min_cost_segments,
    find_pattern_segments,
    total_cost,
)
from tallyflow.llm.secret_scan import (
    COMMON_WORDS,
    build_corpus_dictionary,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_RECORDS, documents
from tests.support import column, rows

RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
PASSWORD_FRAGMENTS = [
    "pass",
    "w0rd",
    "1999",
    "12",
    "-03-",
    "asdf",
    "ghj",
    "aa",
    "Xq",
    "7",
    "!",
    "é",
]


@settings(deadline=None)
@given(st.lists(st.sampled_from(PASSWORD_FRAGMENTS), max_size=6).map("".join))
def test_segmentation_has_minimum_cost(value):
    patterns = list(find_pattern_segments(value, RANKS))

    @functools.cache
    def min_suffix_cost(start):
        if start == len(value):
            return 0.0
        ends = range(start + 1, len(value) + 1)
        candidates = [(end, sum(map(character_cost, value[start:end]))) for end in ends]
        candidates += [
            (pattern.end, pattern.cost)
            for pattern in patterns
            if pattern.start == start
        ]
        return min(
            cost + SEGMENT_COST * (start > 0) + min_suffix_cost(end)
            for end, cost in candidates
        )

    segments = min_cost_segments(value, RANKS)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert total_cost(segments) == pytest.approx(min_suffix_cost(0))


@pytest.mark.parametrize(
    "value, kinds",
    [
        ("P@ssw0rd", ["word"]),
        ("sunshine1987-06-23", ["word", "date"]),
        ("zxcvbnm,./", ["walk"]),
        ("k9#k9#k9#k9#", ["repeat"]),
        ("DRAGONq7z!mqwertyui", ["word", "brute", "walk"]),
    ],
)
def test_detects_each_pattern_kind(value, kinds):
    assert [segment.kind for segment in min_cost_segments(value, RANKS)] == kinds


def test_peak_memory_is_bounded_for_long_value_with_many_patterns():
    # Over twenty keyboard walks start at each character.
    value = "12" * 2_000
    tracemalloc.start()
    try:
        segments = min_cost_segments(value, RANKS)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [segment[:3] for segment in segments] == [("repeat", 0, len(value))]
    assert peak_bytes < 200_000


def test_base_spans_match_reference_regexes(spark):
    key_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = rf"""{key_pattern}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
    ]
    rules.append(("hex", "[0-9a-f]+", 0, 24))
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "ſecret",
        "toKen",
        "=",
        ":",
        ": ",
        '"',
        " ",
        "\t",
    ]
    fragments += ["token=", "AKIA", "AKIAZZZZ0000", "0123456789ab", "abcde", "🙂", "\n"]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)] + [
        "token:token:abcdefg"
    ]

    def find_reference_spans(text):
        matches = (
            (kind, *match.span(group))
            for kind, pattern, group, min_length in rules
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        return sorted(matches, key=lambda span: span[1])

    spans_per_doc = column(
        scan_secrets(documents(spark, texts), ranks=RANKS), "spans", by="doc_id"
    )
    base_spans = [
        [span[:3] for span in spans if span.kind != "credential"]
        for spans in spans_per_doc
    ]
    assert base_spans == list(map(find_reference_spans, texts))
    assert {kind for spans in base_spans for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_flags_only_hard_to_guess_values_as_credentials(spark):
    secret = "k7Qz9vLp2xWm"
    contexts = [
        "🙂 pwd := '{}'",
        "my password is {}.",
        "Authorization: Bearer {}",
        "db://me:{}@h",
    ]
    weak_values = [
        "changeme",
        "xxxxxxxxxxxxxxxx",
        "qwertyuiop",
        "Summer2024",
        "brillig" + "slithy",
    ]
    texts = [
        context.format(value)
        for value in (secret, *weak_values)
        for context in contexts
    ]
    texts += [f"no context for {secret}", "Brillig and slithy, twice brillig."]
    spans_per_doc = column(scan_secrets(documents(spark, texts)), "spans", by="doc_id")
    credentials = [
        [text[span.start : span.end] for span in spans if span.kind == "credential"]
        for text, spans in zip(texts, spans_per_doc)
    ]
    assert credentials == [[secret]] * len(contexts) + [[]] * (
        len(texts) - len(contexts)
    )
    assert total_cost(min_cost_segments(weak_values[-1], RANKS)) > 8


def test_dictionary_ranks_by_frequency_then_alphabetically(spark):
    ranks = build_corpus_dictionary(
        documents(spark, ["Pear, plum. a 12345", "(plum) fig admin"]), size=3
    )
    assert list(ranks)[len(COMMON_WORDS) :] == ["plum", "fig"]


def test_handles_edge_cases_and_secret_at_end_of_long_text(spark):
    value = "".join(random.Random(0).choices("ghjkmnpqrstvwxyzGHJK", k=20_000))
    records = [*EDGE_CASE_RECORDS, (8, f"{'é ' * 200_000}secret={value}", None, None)]
    results = scan_secrets(documents(spark, records)).collect()
    assert len(results) == len(records)
    spans = [(row.doc_id, *span[:3]) for row in results for span in row.spans]
    assert spans == [(8, kind, 400_007, 420_007) for kind in ("assign", "credential")]
    assert rows(scan_secrets(documents(spark, []))) == []
