import itertools
import os
import random
from collections import Counter, defaultdict
from urllib.parse import unquote, urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyflow.llm.flow import min_cost_transfers
from tallyflow.llm.sharding import (
    Block,
    ShardedCorpus,
    plan_moves,
    reshard,
    write_shards,
)
from tests import support
from tests.llm.corpus import EDGE_CASE_RECORDS, documents, generate_text
from tests.support import in_order, rows


@pytest.mark.parametrize("seed", range(40))
def test_min_cost_flow_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.multinomial(7, [0.25] * 4)
    capacities = rng.multinomial(7 + seed % 2, [1 / 3] * 3)
    costs = rng.integers(0, 5, (4, 3))
    flow = min_cost_transfers(
        sizes.tolist(),
        capacities.tolist(),
        lambda source, target: costs[source, target],
    )

    flow_matrix = np.zeros((4, 3), int)
    for edge, amount in flow.items():
        flow_matrix[edge] = amount
    assert (flow_matrix.sum(axis=1) == sizes).all() and (
        flow_matrix.sum(axis=0) <= capacities
    ).all()
    sources = np.repeat(range(4), sizes)
    feasible_costs = (
        costs[sources, targets].sum()
        for targets in itertools.product(range(3), repeat=7)
        if all(targets.count(shard) <= capacities[shard] for shard in range(3))
    )
    assert (flow_matrix * costs).sum() == min(feasible_costs)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 60), max_size=30), min_size=1, max_size=6),
    st.lists(st.integers(0, 3), min_size=1, max_size=6).filter(any),
)
def test_planned_shard_sizes_exceed_capacity_by_at_most_one_document(
    old_shards, weights
):
    blocks = [
        Block(i, j, n, j, j + 1)
        for i, block_sizes in enumerate(old_shards)
        for j, n in enumerate(block_sizes)
    ]
    sizes = Counter(
        {shard: sum(block_sizes) for shard, block_sizes in enumerate(old_shards)}
    )
    for block, target in plan_moves(blocks, weights):
        sizes[block.shard] -= block.size
        sizes[target] += block.size
    max_block_size = max((block.size for block in blocks), default=0)
    for shard, size in sizes.items():
        weight = weights[shard] if shard < len(weights) else 0
        assert size <= (
            sizes.total() * weight / sum(weights) + max_block_size + 1 if weight else 0
        )


def collect_shard_layout(corpus):
    """Return ``{doc_id: (shard, size)}``, asserting that each shard's slots are contiguous."""
    slots_by_shard, layout = defaultdict(list), {}
    for row in corpus.read().collect():
        slots_by_shard[row.shard].append(row.slot)
        layout[row.doc_id] = (row.shard, len(row.text) + 1)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sum(map(len, slots_by_shard.values())) == len(layout)
    return layout


def shard_sizes(layout):
    return np.bincount(*zip(*layout.values()))


def test_adding_a_shard_moves_only_excess_data_and_reuses_unaffected_files(
    spark, tmp_path
):
    rng = random.Random(0)
    texts = [generate_text(i % 1500, rng.choice([5, 20])) for i in range(2000)]
    with support.settings(spark, {"spark.sql.shuffle.partitions": 24}):
        old_corpus = write_shards(
            documents(spark, texts), 3, str(tmp_path / "first layout")
        )
    new_corpus = reshard(old_corpus, [1] * 4, str(tmp_path / "new"))
    before = collect_shard_layout(old_corpus)
    after = collect_shard_layout(ShardedCorpus.load(spark, str(tmp_path / "new")))

    target_size = shard_sizes(before).sum() / 4
    assert before.keys() == after.keys() == set(range(2000))
    assert shard_sizes(after) == pytest.approx(target_size, rel=0.005)
    moved_size = sum(
        size for doc_id, (shard, size) in after.items() if shard != before[doc_id][0]
    )
    assert moved_size == pytest.approx(target_size, rel=0.005)
    assert len({(texts[doc_id], shard) for doc_id, (shard, _) in after.items()}) == len(
        set(texts)
    )
    assert (
        len(set(old_corpus.files) & set(new_corpus.files)) >= len(old_corpus.files) // 2
    )
    assert all(
        os.path.exists(unquote(urlparse(file.uri).path)) for file in old_corpus.files
    )


def test_resharding_to_fewer_weighted_shards_splits_large_duplicate_group(
    spark, tmp_path
):
    texts = [generate_text(i, 10) for i in range(400)] + [
        generate_text("hot", 10)
    ] * 1200
    old_corpus = write_shards(documents(spark, texts), 6, str(tmp_path / "old"))
    sizes = shard_sizes(
        collect_shard_layout(reshard(old_corpus, [1, 0, 2, 1], str(tmp_path / "new")))
    )
    assert sizes / sizes.sum() == pytest.approx([0.25, 0, 0.5, 0.25], abs=0.003)


@pytest.mark.parametrize("records", [EDGE_CASE_RECORDS, []], ids=["odd", "none"])
def test_reshard_round_trip_preserves_all_rows(spark, tmp_path, records):
    old_corpus = write_shards(documents(spark, records), 2, str(tmp_path / "old"))
    resharded_df = reshard(old_corpus, [1] * 16, str(tmp_path / "new")).read()
    actual = rows(
        resharded_df, "doc_id", "text", "lang", "source", "hash", "_metadata", "`a.b`"
    )
    assert actual == in_order(
        (*record, "hash", "_metadata", "a.b") for record in records
    )
    assert len(set(rows(resharded_df, "shard", "slot"))) == len(records)
