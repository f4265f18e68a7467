import pytest
from pyspark.sql.functions import length

from tallyflow.llm.bloom import FILTER_WORDS, BloomFilter
from tallyflow.llm.exact_dedup import (
    content_hash,
    drop_duplicates,
    find_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_RECORDS, documents, extract_corpus_records
from tests.support import in_order, rows, settings

NEAR_DUPLICATE_TEXTS = ["a b", "a  b", "A b", "a b ", "b a", "é", "é"]
RECORDS = [
    *EDGE_CASE_RECORDS,
    *((100 + i, text, "en", "web") for i, text in enumerate(NEAR_DUPLICATE_TEXTS * 2)),
    *((1000 + i, "a third of all rows", "en", "web") for i in range(20)),
]


def colliding_hash(text):
    return (length(text) % 2).cast("string")


def expected_duplicate_groups(keep):
    select_id = min if keep == "smallest" else max
    ids_by_text = {}
    for doc_id, text, *_ in RECORDS:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    return {
        text: (
            select_id((i for i in doc_ids if i is not None), default=None),
            len(doc_ids),
        )
        for text, doc_ids in ids_by_text.items()
    }


@pytest.mark.parametrize(
    "keep, hashing", [("smallest", content_hash), ("largest", colliding_hash)]
)
def test_deduplication_matches_reference_implementation(
    spark, tiny_slices, keep, hashing
):
    docs_df = documents(spark, RECORDS)
    expected = expected_duplicate_groups(keep)
    expected_rows = [
        (i, *expected[t or ""], i == expected[t or ""][0]) for i, t, *_ in RECORDS
    ]
    assert rows(find_duplicate_groups(docs_df, keep, hashing)) == in_order(
        expected_rows
    )

    deduplicated = extract_corpus_records(drop_duplicates(docs_df, keep, hashing))
    assert set(deduplicated) <= set(RECORDS)
    assert sorted((t or "", i) for i, t, *_ in deduplicated) == sorted(
        (text, keep_id) for text, (keep_id, _) in expected.items()
    )


def test_empty_corpus_returns_no_rows(spark):
    assert rows(find_duplicate_groups(documents(spark, []))) == []
    assert extract_corpus_records(drop_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize("words, most_hits", [(FILTER_WORDS.default, 505), (1, 5000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_hits
):
    with settings(spark, {FILTER_WORDS.key: words}):
        bloom = BloomFilter.of(spark.range(500), "id")
    hits = rows(bloom.hits(spark.range(5000)))
    misses = rows(bloom.misses(spark.range(5000)))
    assert hits[:500] == [(i,) for i in range(500)] and len(hits) <= most_hits
    assert sorted(hits + misses) == [(i,) for i in range(5000)]
