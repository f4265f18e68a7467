import random
from pathlib import Path

import pyarrow as pa
import pytest

from tallyflow.llm import tokenizing
from tallyflow.llm.token_counts import count_tokens
from tallyflow.llm.tokenizing import Encoder, SentencePieceEncoder
from tests.llm.corpus import (
    EDGE_CASE_RECORDS,
    documents,
    get_reference_token_ids,
    generate_text,
)
from tests.support import in_order, rows

# Synthetic fragments that tokenize differently when split at a chunk boundary.
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "'s",
    "'",
    "ll",
    "İ",
    "ΟΣ",
    "e",
    "́",
    "̣",
]
EDGE_CASE_FRAGMENTS += [
    "ᄀ",
    "ᅡ",
    "🙂",
    "漢",
    "12",
    "!",
    ".",
    ",",
    "Word",
    " ",
    " ",
    "  ",
    "\n",
    " ",
    "\x1c",
]


def generate_edge_case_texts(count, fragments_per_text):
    rng = random.Random(3)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=fragments_per_text))
        for _ in range(count)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    tokenizer_path = tokenizing.resolve_tokenizer_path(name)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 900)
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    assert encoder.goes_by_words == ("word_bpe" in tokenizer_path)
    texts = ["", " ", *generate_edge_case_texts(1500, 25)]
    expected = get_reference_token_ids(tokenizer_path, texts)
    for batch_size in (1, 2, 100, len(texts), len(texts)):
        ids, offsets = encoder.ids(pa.array(texts[:batch_size]))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected[:batch_size]


def test_long_texts_are_encoded_in_chunks_without_changing_token_ids(
    tokenizer_path, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_CHUNK_CHARS", 128)
    monkeypatch.setattr(tokenizing, "_OVERLAP_CHARS", 64)
    definition = Path(tokenizer_path).read_bytes()
    is_sentencepiece = tokenizer_path.endswith(".model")
    encoder = (
        SentencePieceEncoder(definition)
        if is_sentencepiece
        else Encoder(definition.decode())
    )
    texts = generate_edge_case_texts(40, 600)
    texts += ["".join(text.split()) for text in texts]
    texts += [
        "",
        "short",
        "y" * 3000,
        f"a{' ' * 900}b",
        *("z," * n for n in (64, 65, 96, 97)),
    ]
    ids, offsets = encoder.ids(pa.array(texts))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == get_reference_token_ids(tokenizer_path, texts)

    chunks, encode = [], encoder.with_offsets
    monkeypatch.setattr(
        encoder, "with_offsets", lambda text: chunks.append(text) or encode(text)
    )
    encoder.ids(
        pa.array(
            [generate_text(0, 2000).replace(" ", " " if is_sentencepiece else "/")]
        )
    )
    assert len(chunks) > 50 and max(map(len, chunks)) == 128 + 2 * 64


def test_chunked_token_counts_match_full_text_counts(spark, tokenizer_path):
    texts = [
        *generate_edge_case_texts(60, 400),
        generate_text(0, 900),
        f"{generate_text(1, 99)} {'y' * 700} {generate_text(2, 3000)}",
    ]
    texts += [f"a{' ' * 2000}b", "e" + "̣́" * 600, *("z " * n for n in (128, 129, 161))]
    records = [(100 + i, text, "en", "web") for i, text in enumerate(texts)]
    records += [*EDGE_CASE_RECORDS[:-2], records[0], (None, *records[1][1:])]
    actual = count_tokens(documents(spark, records), tokenizer_path, 256, 64).collect()

    full_texts = [text or "" for _, text, *_ in records]
    reference = zip(
        records, full_texts, get_reference_token_ids(tokenizer_path, full_texts)
    )
    expected = (
        (record[0], len(text.encode()), len(ids)) for record, text, ids in reference
    )
    assert in_order(row[:3] for row in actual) == in_order(expected)
    chunk_counts = {row.doc_id: row.n_chunks for row in actual}
    assert chunk_counts[160] >= len(texts[60]) // 256
    assert 1 < chunk_counts[161] <= len(texts[61]) // 2000 + 1


def test_count_tokens_handles_very_long_texts_and_empty_input(spark):
    path = tokenizing.resolve_tokenizer_path("word_bpe_49k.json")
    records = EDGE_CASE_RECORDS[-2:]
    expected = [
        (len(ids),)
        for ids in get_reference_token_ids(path, [text for _, text, *_ in records])
    ]
    assert rows(count_tokens(documents(spark, records), path), "n_tokens") == sorted(
        expected
    )
    assert rows(count_tokens(documents(spark, []), path)) == []
