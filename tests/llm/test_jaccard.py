import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyflow.llm import jaccard
from tallyflow.llm.candidates import BLOCK_NODES, PAIR_TYPE, RUN_BYTES
from tallyflow.llm.components import connected_components
from tallyflow.llm.jaccard import JaccardJoin
from tallyflow.llm.minhash import SIGNATURE_DTYPE, SimilarityConfig, least_matches
from tallyflow.session import MIN_SLICE_ROWS
from tests.llm.corpus import (
    EDGE_CASE_RECORDS,
    documents,
    extract_corpus_records,
    generate_text,
)
from tests.support import assert_rows_equal, in_order, rows, settings, table


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"typo{rng.randrange(3)}"
    return " ".join(words)


TEXTS = [
    *(apply_random_edits(generate_text(0, 150), seed, seed % 4) for seed in range(60)),
    # A chain of similar texts whose endpoints share no shingles, then pairs at and just below the threshold.
    *(make_numbered_words("w", 8 * i, 8 * i + 100) for i in range(16)),
    *(make_numbered_words("at", 0, stop) for stop in (44, 54)),
    *(make_numbered_words("below", 0, stop) for stop in (44, 55)),
    *(
        f"{generate_text('shared', 40)} {generate_text(seed, 30)}"
        for seed in range(1, 20)
    ),
    "Two\tWords",
    "two words",
    "words two",
]
RECORDS = EDGE_CASE_RECORDS + [
    (1000 - i, text, "en", "web") for i, text in enumerate(TEXTS)
]


def shingles(text):
    words = (text or "").lower().encode().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def smallest(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


SHINGLE_SETS = [shingles(text) for _, text, *_ in RECORDS]
SIMILAR_PAIRS = {
    (i, j): len(a & b) / len(a | b)
    for (i, a), (j, b) in itertools.combinations(enumerate(SHINGLE_SETS), 2)
    if 5 * len(a & b) >= 4 * (len(a) + len(b) - len(a & b))
}
CANONICAL_IDS = [
    smallest(r[0] for r, other in zip(RECORDS, SHINGLE_SETS) if other == current)
    for current in SHINGLE_SETS
]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


@pytest.fixture
def tiled(spark):
    """Yield a join that splits each large bucket into multiple tiles and each tile into multiple jobs."""
    with settings(
        spark, {BLOCK_NODES.key: 12, RUN_BYTES.key: 6000, MIN_SLICE_ROWS.key: 10}
    ):
        yield JaccardJoin.of(documents(spark, RECORDS))


def test_pairs_match_brute_force(tiled):
    expected = {
        (*sorted((CANONICAL_IDS[i], CANONICAL_IDS[j])), similarity)
        for (i, j), similarity in SIMILAR_PAIRS.items()
        if similarity < 1
    }
    assert 0.8 in SIMILAR_PAIRS.values()
    assert_rows_equal(tiled.pairs().collect(), expected)


def test_clusters_and_edge_counts_match_brute_force(tiled):
    components = find_connected_components(range(len(RECORDS)), SIMILAR_PAIRS)
    class_ids = [
        smallest(RECORDS[j][0] for j in components[i]) for i in range(len(RECORDS))
    ]
    expected = [
        (
            record[0],
            class_ids[i],
            sum(i in edge for edge in SIMILAR_PAIRS),
            len(components[i]),
            CANONICAL_IDS[i],
        )
        for i, record in enumerate(RECORDS)
    ]
    assert rows(tiled.classes()) == in_order(expected)


@pytest.fixture
def planned(monkeypatch):
    """Capture the ``pair_jobs`` DataFrames, which hold the candidate pairs the join verifies."""
    job_dfs = []
    original_pair_jobs = jaccard.pair_jobs

    def spy_pair_jobs(*args):
        job_dfs.append(original_pair_jobs(*args))
        return job_dfs[-1]

    monkeypatch.setattr(jaccard, "pair_jobs", spy_pair_jobs)
    return job_dfs


def test_large_near_duplicate_clique_avoids_all_pairs_comparison(spark, planned):
    # The last text has an edge to every other text but is not similar enough to join their clique.
    texts = [f"{make_numbered_words('w', 0, 100)} visitor{i}" for i in range(3000)] + [
        make_numbered_words("w", 0, 86)
    ]
    clusters_df = JaccardJoin.of(documents(spark, texts)).classes()
    assert rows(clusters_df.groupBy("class_id", "n_links").count()) == [(0, 3000, 3001)]
    assert (
        sum(len(job.pairs) for job in planned[0].collect())
        == 3000 * 2 * PAIR_TYPE.itemsize
    )


def test_dedup_plans_no_candidate_pairs_for_large_star_cluster(spark, planned):
    # Each copy has a similarity of 0.86 to the original, but only 0.75 to any other copy.
    original = make_numbered_words("w", 0, 100)
    texts = [
        f"{original} {make_numbered_words(f'visitor{i}x', 0, 16)}" for i in range(3000)
    ] + [original]
    assert rows(JaccardJoin.of(documents(spark, texts)).survivors(), "doc_id") == [(0,)]
    assert (
        sum(len(job.pairs) for job in planned[0].collect()) // (2 * PAIR_TYPE.itemsize)
        == 0
    )


@pytest.mark.parametrize(
    "block_nodes", [BLOCK_NODES.default, 3], ids=["whole", "crowded"]
)
def test_dedup_keeps_one_row_per_cluster(spark, block_nodes):
    clusters = {
        frozenset(members)
        for members in find_connected_components(
            range(len(RECORDS)), SIMILAR_PAIRS
        ).values()
    }
    with settings(spark, {BLOCK_NODES.key: block_nodes}):
        deduplicated = extract_corpus_records(
            JaccardJoin.of(documents(spark, RECORDS)).survivors()
        )
    assert len(deduplicated) == len(clusters)
    for members in clusters:
        (representative,) = {RECORDS[i] for i in members} & set(deduplicated)
        assert representative[0] == smallest(RECORDS[i][0] for i in members)


def test_empty_input_returns_no_clusters(spark):
    assert rows(JaccardJoin.of(documents(spark, [])).classes()) == []


def test_pruning_bound_is_where_posterior_crosses_tolerance():
    similarity = np.linspace(0, 1, 200_001)

    def posterior(num_matches, num_compared):
        density = similarity**num_matches * (1 - similarity) ** (
            num_compared - num_matches
        )
        return density[similarity >= 0.8].sum() / density.sum()

    for num_compared in (32, 96, 160):
        min_matches = least_matches(num_compared, 0.8, 1e-4)
        assert (
            posterior(min_matches - 1, num_compared)
            < 1e-4
            <= posterior(min_matches, num_compared)
        )


@pytest.mark.parametrize("shared, survivors", [(80, 500), (40, 0)])
def test_minhash_estimates_jaccard_and_pruning_keeps_similar_pairs(shared, survivors):
    config = SimilarityConfig()
    texts = [
        make_numbered_words(f"p{pair}w", 0, size + 4)
        for pair in range(500)
        for size in (shared, 100)
    ]
    signature_bytes = b"".join(
        map(config.signature, config.shingle_sets(pa.array(texts)))
    )
    signatures = np.frombuffer(signature_bytes, SIGNATURE_DTYPE).reshape(len(texts), -1)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    true_jaccard = shared / 100
    assert estimates.mean() == pytest.approx(true_jaccard, abs=0.01)
    assert estimates.var() == pytest.approx(
        true_jaccard * (1 - true_jaccard) / config.n_values, rel=0.25
    )
    pairs = np.arange(len(texts)).reshape(-1, 2).T
    assert config.plausible(signatures, pairs).shape[1] == survivors


def test_rejects_too_few_lsh_bands_for_threshold():
    with pytest.raises(ValueError, match="more bands"):
        SimilarityConfig(threshold=0.5)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(8)
    edges = [
        *itertools.pairwise(rng.sample(range(40), 40)),
        *((199, i) for i in range(100, 200)),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    components = find_connected_components(range(300), edges)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert rows(connected_components(table(spark, "a long, b long", edges))) == expected
