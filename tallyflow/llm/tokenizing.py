"""Tokenize text on executors, using SentencePiece for ``.model`` files and ``tokenizers`` otherwise."""

from __future__ import annotations

import functools
import itertools
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Encoding, Tokenizer

from tallyflow.llm.batches import (
    DictionaryEncodedWords,
    lengths_to_offsets,
    to_string_list,
)

_REMEMBERED_WORDS = 750_000
_LONGEST_REMEMBERED_BYTES = 40
_TEXTS_PER_CALL = 512
# The tokenizer libraries use over 100 bytes per character, so longer texts are encoded in chunks.
_CHUNK_CHARS = 2**16
_OVERLAP_CHARS = 256
# Splitting a text can change this many pre-tokens at either end of a chunk.
_UNSTABLE_WORDS = 2
# SentencePiece's marker for a space.
_SPACE_MARK = "\u2581"
# Probe text with every kind of ASCII whitespace next to letters, digits, marks and punctuation.
_PROBE = (
    " It's  a\ttest,\n\nwith 12 345 .\r\n's \u0301e\x0b(ΟΔΟΣ)\x0c— ! ! of the 漢 字 "
)
# A plain word consists of Latin-1 letters with optional trailing punctuation.
_LETTERS = "".join(
    c for c in map(chr, (*range(65, 123), *range(192, 256))) if c.isalpha()
)
_STOPS = ".,;:!?"
_PLAIN_WORD = f"^[{_LETTERS}]+[{_STOPS}]*$"
_PLAIN_PROBE = [
    f"A{letter}{punct * n}" for letter in _LETTERS for punct in _STOPS for n in (1, 3)
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition so that executors do not need a copy of the file."""
    with (
        open(path, "rb") if path.endswith(".model") else open(path, encoding="utf-8")
    ) as file:
        return spark.sparkContext.broadcast(file.read())


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str | bytes) -> Encoder | SentencePieceEncoder:
    """Return an encoder, cached per worker process so that its word cache persists across tasks."""
    # Spark already runs a worker on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return (
        SentencePieceEncoder(definition)
        if isinstance(definition, bytes)
        else Encoder(definition)
    )


@dataclass(frozen=True)
class PieceEncoding:
    """The subset of ``Encoding`` needed to splice chunks."""

    ids: list[int]
    offsets: list[tuple[int, int]]
    word_ids: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)


class SentencePieceEncoder:
    """The equivalent of :class:`Encoder` for a SentencePiece model.

    SentencePiece has no pre-tokenizer. However, if no piece contains a space after a non-space
    character, no token spans the start of a run of spaces, so those positions serve as word
    boundaries. For any other model, the entire text is treated as one word.
    """

    longest_added_token = 0

    def __init__(self, definition: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=definition, num_threads=1)
        pieces = map(self._model.id_to_piece, range(len(self._model)))
        self._has_words = not any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        )

    def with_offsets(self, text: str) -> PieceEncoding:
        encoded = self._model.encode(text, out_type="offset_mapping")
        is_word_start = [
            self._has_words
            and piece.startswith(_SPACE_MARK)
            and not prev_piece.endswith(_SPACE_MARK)
            for prev_piece, piece in zip(["", *encoded["pieces"]], encoded["pieces"])
        ]
        return PieceEncoding(
            encoded["ids"], encoded["offsets"], np.cumsum(is_word_start)
        )

    def at_once(self, texts: list[str]) -> Iterable[list[int]]:
        return map(self._model.encode, texts)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = _encode_batch(self, to_string_list(texts))
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()


class Encoder:
    """Encode full texts with ``tokenizers``, without added special tokens, truncation or padding.

    If the tokenizer discards whitespace and no token spans it, a text's ids are the concatenated
    ids of its words. Each distinct word is then encoded only once, which is several times faster.
    If the tokenizer is also case-insensitive and splits letters from punctuation, ``Word,`` is
    looked up as ``word`` and ``,``. The first ``_REMEMBERED_WORDS`` words are cached across batches.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.longest_added_token = max(map(len, added_tokens), default=0)
        self.goes_by_words = all(
            token.split() == [token] for token in added_tokens
        ) and (
            _encode_batch(self, [_PROBE]).values
            == _encode_batch(self, _PROBE.split()).values
        )
        normalised_probe = to_string_list(_normalise_words(pa.array(_PLAIN_PROBE)))
        self._simplifies = not any(
            re.fullmatch(f"[{_LETTERS}{_STOPS}]+", t) for t in added_tokens
        ) and (
            _encode_batch(self, _PLAIN_PROBE) == _encode_batch(self, normalised_probe)
        )

    def with_offsets(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def at_once(self, texts: list[str]) -> Iterable[list[int]]:
        """Return the token ids of each text in a small batch of short texts."""
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return (encoding.ids for encoding in encodings)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and each text's start offset in it."""
        if not self.goes_by_words:
            id_lists = _encode_batch(self, to_string_list(texts))
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        words = DictionaryEncodedWords.split(texts)
        vocabulary = words.vocabulary.cast(pa.string())
        if self._simplifies:
            parts = DictionaryEncodedWords.split(_normalise_words(vocabulary))
            id_lists = _concat_word_ids(
                _concat_word_ids(self._look_up(parts.vocabulary), parts), words
            )
        else:
            id_lists = _concat_word_ids(self._look_up(vocabulary), words)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding only cache misses. Words must be distinct."""
        word_indices = pc.index_in(self._words, words)
        is_hit = word_indices.is_valid()
        hit_indices = word_indices.filter(is_hit).to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = _encode_batch(self, to_string_list(new_words))
        id_lists = pa.concat_arrays([self._word_ids.filter(is_hit), new_ids])

        if free_slots := _REMEMBERED_WORDS - len(self._words):
            is_cacheable = pc.less_equal(
                pc.binary_length(new_words), _LONGEST_REMEMBERED_BYTES
            )
            self._words = pa.concat_arrays(
                [self._words, new_words.filter(is_cacheable)[:free_slots]]
            )
            self._word_ids = pa.concat_arrays(
                [self._word_ids, new_ids.filter(is_cacheable)[:free_slots]]
            )
        return id_lists.take(np.argsort(np.concatenate([hit_indices, miss_indices])))


def find_stable_words(
    encoding: Encoding | PieceEncoding, chunk_start: int, low: int, high: int
) -> list[tuple[int, int]]:
    """Return ``(fingerprint, first token index)`` for each stable word between ``low`` and ``high``.

    ``chunk_start``, ``low`` and ``high`` are offsets in the full text, while token indices are
    relative to the chunk. A fingerprint covers the word's offsets and token ids.
    """
    word_ids = np.array(encoding.word_ids)
    spans = encoding.offsets
    ids = encoding.ids
    word_starts = np.flatnonzero(np.diff(word_ids, prepend=-1)).tolist()
    stable_words = []
    for start_idx, end_idx in itertools.pairwise(
        word_starts[_UNSTABLE_WORDS : 1 - _UNSTABLE_WORDS]
    ):
        start = spans[start_idx][0] + chunk_start
        end = spans[end_idx - 1][1] + chunk_start
        # One character can be normalised into several words, which offsets cannot distinguish.
        if (
            low <= start
            and end <= high
            and spans[start_idx - 1][1] <= spans[start_idx][0]
        ):
            digest = xxhash.xxh32_intdigest(
                repr((end, ids[start_idx:end_idx])).encode()
            )
            stable_words.append((start << 32 | digest, start_idx))
    return stable_words


def _encode_batch(
    encoder: Encoder | SentencePieceEncoder, texts: list[str]
) -> pa.ListArray:
    ids, offsets = array("I"), [0]
    for is_long, group in itertools.groupby(
        texts, lambda text: len(text) > _CHUNK_CHARS
    ):
        while batch := list(itertools.islice(group, 1 if is_long else _TEXTS_PER_CALL)):
            for text_ids in (
                [_encode_long_text(encoder, *batch)]
                if is_long
                else encoder.at_once(batch)
            ):
                ids.extend(text_ids)
                offsets.append(len(ids))
    return pa.ListArray.from_arrays(offsets, np.asarray(ids))


def _encode_long_text(
    encoder: Encoder | SentencePieceEncoder, text: str
) -> Iterator[int]:
    """Yield the token ids of a long text by splicing overlapping chunks at stable words.

    A chunk that shares no stable word with the start of the next one is doubled in length. A single
    very long word, which cannot be split, is therefore encoded in full only once.
    """
    radius = _OVERLAP_CHARS - encoder.longest_added_token
    # The left chunk starts at ``chunk_start``; the previous chunk covered its first ``num_emitted`` ids.
    chunk_start = 0
    num_emitted = 0
    boundary = _CHUNK_CHARS
    while (overlap_end := boundary + _OVERLAP_CHARS) < len(text):
        overlap_start = boundary - _OVERLAP_CHARS
        window = (boundary - radius, boundary + radius)
        if right_words := dict(
            find_stable_words(
                encoder.with_offsets(text[overlap_start:overlap_end]),
                overlap_start,
                *window,
            )
        ):
            left_encoding = encoder.with_offsets(text[chunk_start:overlap_end])
            left_words = dict(find_stable_words(left_encoding, chunk_start, *window))
            if common_words := left_words.keys() & right_words.keys():
                yield from left_encoding.ids[
                    num_emitted : left_words[min(common_words)]
                ]
                chunk_start = overlap_start
                num_emitted = right_words[min(common_words)]
        boundary += max(_CHUNK_CHARS, boundary - chunk_start)
    (last_chunk_ids,) = encoder.at_once([text[chunk_start:]])
    yield from itertools.islice(last_chunk_ids, num_emitted, None)


def _normalise_words(words: pa.Array) -> pa.Array:
    """ASCII-lowercase plain words and add a space before their punctuation; leave others unchanged."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    stems = pc.ascii_rtrim(words, _STOPS)
    punctuation = pc.utf8_ltrim(words, _LETTERS)
    normalised = pc.binary_join_element_wise(pc.ascii_lower(stems), punctuation, " ")
    return pc.if_else(is_plain, normalised, words)


def _concat_word_ids(ids: pa.ListArray, words: DictionaryEncodedWords) -> pa.ListArray:
    """Return the token ids of each text in ``words``, given the ``ids`` of each vocabulary entry."""
    ids_per_word = ids.take(words.codes)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(words.offsets), ids_per_word.values
    )
