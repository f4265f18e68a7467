import bisect
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from tallyflow.llm import packing
from tallyflow.llm.packing import assemble_sequences, pack_best_fit, split_into_pieces
from tallyflow.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_RECORDS, documents, get_reference_token_ids
from tests.support import in_order, rows, table


def make_pieces_df(spark, lengths):
    records = [(i % 7, 0, length, "mine", "old") for i, length in enumerate(lengths)]
    return table(
        spark,
        "doc_id long, piece int, length long, size string, offset string",
        records,
    )


def count_valid_sequences(packed_rows, capacity):
    spans_by_sequence = defaultdict(list)
    for row in packed_rows:
        spans_by_sequence[row.sequence_id].append((row.offset, row.length))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == list(
            itertools.accumulate(lengths, initial=0)
        )
        assert sum(lengths) <= capacity
    return len(spans_by_sequence)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def test_packing_efficiency_is_close_to_sequential_best_fit(spark):
    rng = random.Random(5)
    lengths = [min(int(rng.lognormvariate(3.4, 0.8)) + 1, 128) for _ in range(2000)]
    packed_rows = pack_best_fit(make_pieces_df(spark, lengths), 128).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert {row.size for row in packed_rows} == {"mine"}
    assert count_valid_sequences(packed_rows, 128) <= 1.005 * best_fit_decreasing(
        lengths, 128
    )


def test_finds_best_fit_across_range_partitions(spark, tiny_slices):
    packed_rows = pack_best_fit(
        make_pieces_df(spark, [6, 7, 8, 4, 3, 2] * 30), 10
    ).collect()
    assert count_valid_sequences(packed_rows, 10) == 90


def test_packs_many_small_pieces_in_one_step(spark, tiny_slices, monkeypatch):
    calls, original_step = [], packing._step
    monkeypatch.setattr(
        packing, "_step", lambda *args: calls.append(1) or original_step(*args)
    )
    assert (
        count_valid_sequences(
            pack_best_fit(make_pieces_df(spark, [1] * 3000), 512).collect(), 512
        )
        == 6
    )
    assert len(calls) == 1


def test_null_doc_ids_do_not_skew_range_partitions(spark, tiny_slices, monkeypatch):
    depth_dfs = []
    original_with_depth = packing._with_depth

    def spy_with_depth(*args):
        depth_dfs.append(original_with_depth(*args))
        return depth_dfs[-1]

    monkeypatch.setattr(packing, "_with_depth", spy_with_depth)
    pieces_df = table(
        spark, "doc_id long, piece int, length long", [(None, 0, 4)] * 2000
    )
    assert count_valid_sequences(pack_best_fit(pieces_df, 64).collect(), 64) == 125
    partition_counts_df = depth_dfs[0].filter("is_piece").groupBy("part").count()
    assert max(count for _, count in partition_counts_df.collect()) < 200


def test_piece_token_ids_match_full_text_tokenization(spark, tokenizer_path):
    encoded = get_reference_token_ids(
        tokenizer_path, [text or "" for _, text, *_ in EDGE_CASE_RECORDS]
    )
    expected = []
    for (doc_id, *_), token_ids in zip(EDGE_CASE_RECORDS, encoded):
        ids = [*token_ids, 9]
        for piece_index, chunk in enumerate(
            ids[start : start + 5] for start in range(0, len(ids), 5)
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    5 * piece_index,
                    len(chunk),
                    np.array(chunk, "<u4").tobytes(),
                )
            )
    pieces_df = split_into_pieces(
        documents(spark, EDGE_CASE_RECORDS), tokenizer_path, 5, end_id=9
    )
    assert rows(pieces_df) == in_order(expected)


def test_assembled_sequences_contain_every_piece_at_its_offset(spark):
    pieces_df = split_into_pieces(
        documents(spark, EDGE_CASE_RECORDS),
        resolve_tokenizer_path("word_bpe_49k.json"),
        2048,
    )
    packed_df = pack_best_fit(pieces_df, 2048)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    assert count_valid_sequences(packed_rows, 2048) == len(sequences)
    assert sum(row.piece == 0 for row in packed_rows) == len(EDGE_CASE_RECORDS)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        rows(pack_best_fit(make_pieces_df(spark, []), 8), "sequence_id", "offset") == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_best_fit(make_pieces_df(spark, [None, 0, 8, 9]), 8)
