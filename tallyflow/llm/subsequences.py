"""The gap-weighted subsequence kernel on words (Lodhi et al., 2002).

Each subsequence of ``SUBSEQUENCE_LENGTH`` characters that skips at most ``MAX_GAP`` characters is a
feature, weighted by ``DECAY`` to the power of the number skipped. The word's start and end markers
count as characters. The kernel is the cosine similarity of two feature vectors, so an inserted
letter only downweights the features that span it, whereas it would break contiguous n-grams.
Features are hashed into ``DIMENSION`` bins.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence

import numpy as np

from tallyflow.llm.batches import code_points, lengths_to_offsets

SUBSEQUENCE_LENGTH = 3
MAX_GAP = 3
DECAY = 0.7
_HASH_BITS = 20
DIMENSION = 2**_HASH_BITS
_GAP_BITS = MAX_GAP.bit_length()
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD_BATCH_SIZE = 2048


def encode_with_boundaries(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' concatenated code points, with boundary markers, and each word's offset."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    return code_points(f"<{'><'.join(words)}>"), lengths_to_offsets(sizes)


def embed_words(
    words: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield unit feature vectors of non-empty words as ``(word indices, bins, values)`` batches."""
    char_codes, offsets = encode_with_boundaries(words)
    sizes = np.diff(offsets)
    gap_weights = (DECAY ** np.arange(MAX_GAP + 1)).astype(np.float32)
    for size in np.unique(sizes).tolist():
        positions, gaps = _subsequence_indices(size)
        word_indices = np.flatnonzero(sizes == size)
        for rows in np.split(
            word_indices, range(_WORD_BATCH_SIZE, len(word_indices), _WORD_BATCH_SIZE)
        ):
            char_matrix = char_codes[offsets[rows, None] + np.arange(size)]
            hashes = np.uint32(0)
            for char_indices in positions.T:
                hashes = (
                    hashes + char_matrix.take(char_indices, axis=1)
                ) * _HASH_MULTIPLIER
            sorted_keys = np.sort(
                hashes >> (32 - _HASH_BITS) << _GAP_BITS | gaps, axis=1
            )
            bins = sorted_keys >> _GAP_BITS
            weights = gap_weights.take(sorted_keys & (2**_GAP_BITS - 1))
            is_first = np.ones(bins.shape, bool)
            is_first[:, 1:] = bins[:, 1:] != bins[:, :-1]
            values = np.zeros(bins.shape, np.float32)
            values[is_first] = np.bincount(is_first.cumsum() - 1, weights.ravel())
            yield rows, bins, values / np.linalg.norm(values, axis=1, keepdims=True)


def feature_dot_products(words: Sequence[str], weights: np.ndarray) -> np.ndarray:
    """Return the dot product of each word's feature vector with ``DIMENSION`` weights."""
    result = np.zeros(len(words), np.float32)
    for rows, bins, values in embed_words(words):
        result[rows] = np.einsum("ij,ij->i", values, weights.take(bins))
    return result


class Landmarks:
    """Landmark words for kernel evaluation, stored as a dense matrix over the bins they use."""

    def __init__(self, words: Sequence[str]) -> None:
        batches = list(embed_words(words))
        self._bins = np.unique(np.concatenate([bins.ravel() for _, bins, _ in batches]))
        self._row_of_bin = np.full(DIMENSION, len(self._bins), np.int32)
        self._row_of_bin[self._bins] = np.arange(len(self._bins))
        self._matrix = np.zeros((len(self._bins) + 1, len(words)), np.float32)
        for rows, bins, values in batches:
            np.add.at(self._matrix, (self._row_of_bin[bins], rows[:, None]), values)

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        result = np.zeros((len(words), self._matrix.shape[1]), np.float32)
        for rows, bins, values in embed_words(words):
            for row, matrix_rows, weights in zip(rows, self._row_of_bin[bins], values):
                result[row] = weights @ self._matrix[matrix_rows]
        return result

    def combined(self, coefficients: np.ndarray) -> np.ndarray:
        """Return :func:`feature_dot_products` weights that give ``kernel(words) @ coefficients``."""
        weights = np.zeros(DIMENSION, np.float32)
        weights[self._bins] = self._matrix[:-1] @ coefficients.astype(np.float32)
        return weights


@functools.cache
def _subsequence_indices(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and total gap of each subsequence in a word of ``size`` characters."""
    positions = np.array(list(itertools.combinations(range(size), SUBSEQUENCE_LENGTH)))
    gaps = positions[:, -1] - positions[:, 0] + 1 - SUBSEQUENCE_LENGTH
    return positions[gaps <= MAX_GAP], gaps[gaps <= MAX_GAP].astype(np.uint32)
