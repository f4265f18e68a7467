"""Word shingles, MinHash signatures, Bayesian candidate pruning and exact Jaccard verification."""

from __future__ import annotations

import functools
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyflow.llm.batches import DictionaryEncodedWords, to_string_list

# MinHash values are truncated to 16 bits. A collision (1 in 65,536) can only keep a candidate pair,
# never prune one.
SIGNATURE_DTYPE = np.dtype("<u2")
_HASHES_PER_STEP = 32
_SHINGLE_BATCH_SIZE = 1024
_WORD_BATCH_SIZE = 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching criteria and the acceptable false-negative probability.

    Attributes:
        threshold: minimum Jaccard similarity between the shingle sets of two linked texts.
        width: words per shingle. Words are split on ASCII whitespace and lower-cased. A text with
            fewer words yields a single shingle containing all of them.
        bands, band_rows: LSH banding. Pairs that match on every value in any band are candidates.
        tolerance: a candidate is pruned once the posterior probability that it reaches the
            threshold falls below this value.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 32
    band_rows: int = 5
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if (1 - self.threshold**self.band_rows) ** self.bands > 10 * self.tolerance:
            raise ValueError(
                "these bands miss too many pairs; use more bands or fewer band_rows"
            )

    @property
    def n_values(self) -> int:
        return self.bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = DictionaryEncodedWords.split(texts)
        lowercase_vocab = to_string_list(
            pc.utf8_lower(words.vocabulary).cast(pa.binary())
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercase_vocab), np.uint64
        )[words.codes]
        shingle_sets = []
        for start, stop in itertools.pairwise(words.offsets.tolist()):
            n_shingles = max(stop - start - self.width + 1, 1)
            shingles = np.zeros(n_shingles, np.uint64)
            for offset in range(start, min(start + self.width, stop)):
                shingles = (
                    shingles * _HASH_MULTIPLIER
                    + word_hashes[offset : offset + n_shingles]
                )
            shingles.sort()
            shingle_sets.append(
                shingles[np.append(True, shingles[1:] != shingles[:-1])]
            )
        return shingle_sets

    def signature(self, shingles: np.ndarray) -> bytes:
        multipliers = _hash_multipliers(self.n_values)
        odd_hashes = (shingles >> np.uint64(32)).astype(np.uint32) | 1
        batch_starts = range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE)
        minima = (
            (multipliers * odd_hashes[i : i + _SHINGLE_BATCH_SIZE]).min(axis=1)
            for i in batch_starts
        )
        return (
            (functools.reduce(np.minimum, minima) >> 1)
            .astype(SIGNATURE_DTYPE)
            .tobytes()
        )

    def first_met_in(
        self, band: int, signatures: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Drop pairs that match in an earlier band, so that only one bucket processes each pair."""
        banded = signatures.reshape(len(signatures), self.bands, self.band_rows).astype(
            np.uint64
        )
        band_keys = functools.reduce(
            lambda acc, row: acc * _HASH_MULTIPLIER + row, banded.T
        )
        for earlier_keys in band_keys[:band]:
            pairs = pairs[:, earlier_keys[pairs[0]] != earlier_keys[pairs[1]]]
        return pairs

    def plausible(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Compare signatures incrementally and return the pairs that pass Bayesian pruning."""
        match_counts = np.zeros(pairs.shape[1], np.int64)
        for start in range(0, self.n_values, _HASHES_PER_STEP):
            values = signatures[:, start : start + _HASHES_PER_STEP]
            match_counts += (values[pairs[0]] == values[pairs[1]]).sum(axis=1)
            compared = start + values.shape[1]
            is_candidate = match_counts >= least_matches(
                compared, self.threshold, self.tolerance
            )
            pairs = pairs[:, is_candidate]
            match_counts = match_counts[is_candidate]
        return pairs


@functools.cache
def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum number of matches, out of ``compared`` values, needed to avoid pruning.

    Under a uniform prior, the similarity after ``m`` matches is Beta(m + 1, compared - m + 1). Its
    mass above the threshold equals P(Binomial(compared + 1, threshold) <= m).
    """
    n = compared + 1
    pmf = (
        math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m) for m in range(n)
    )
    posteriors = itertools.accumulate(pmf)
    return next(
        (m for m, posterior in enumerate(posteriors) if posterior >= tolerance),
        compared,
    )


def exact_jaccard(shingle_sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Compute each pair's Jaccard similarity from bitmaps of shingles found in multiple sets."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = (doc_freqs > 1)[shingle_ids]
    bit_indices = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]].astype(
        np.uint64
    )
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
    bitmaps = np.zeros(
        (len(shingle_sets), np.count_nonzero(doc_freqs > 1) // 64 + 1), np.uint64
    )
    np.bitwise_or.at(
        bitmaps, (set_indices, bit_indices // 64), np.uint64(1) << bit_indices % 64
    )

    batch_size = max(_WORD_BATCH_SIZE // bitmaps.shape[1], 1)
    batches = np.hsplit(pairs, range(batch_size, pairs.shape[1], batch_size))
    intersection_sizes = np.concatenate(
        [np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(1) for a, b in batches]
    )
    return intersection_sizes / (sizes[pairs].sum(axis=0) - intersection_sizes)


@functools.cache
def _hash_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each of which permutes the odd 32-bit integers."""
    multipliers = [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(count)]
    return np.array(multipliers, np.uint32)[:, None]
