"""Language identification by kernel ridge regression on a blended-spectrum presence kernel.

The kernel of two texts is the number of distinct character n-grams they share, over all lengths up
to ``LONGEST_GRAM``, normalised so that a text has kernel 1 with itself. Matching is
case-insensitive, and non-letters are treated as spaces. N-grams are hashed into ``DIMENSION`` bins,
so feature vectors have a fixed size regardless of text length.

A subset of the training texts serves as Nystrom landmarks. Executors accumulate the normal
equations of a one-vs-rest regression per language, which are then solved once on the driver.
Scoring needs no shuffle.

Every row is scored on its full text, regardless of its id or any duplicates. Empty input gives
empty output. Other columns are not read.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from tallyflow.llm.batches import (
    code_points,
    map_batches,
    map_text_batches,
    sanitized_text,
    to_string_list,
)
from tallyflow.llm.training import nystrom_map, stratified_sample
from tallyflow.session import materialize

UNDETERMINED = "und"
LONGEST_GRAM = 4
_HASH_BITS = 16
DIMENSION = 2**_HASH_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
_WINDOW_CHARS = 2**18
_TEXTS_PER_PRODUCT = 32
_TRAINING_TASKS = 8


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` is the landmark presence matrix times the per-language coefficients. Precomputing
    this product gives the same scores as evaluating the kernel against every landmark, and needs
    only one narrow matrix multiplication per batch of texts.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def outputs(self, texts: Sequence[str]) -> np.ndarray:
        """Return the regression score per text and language: near 1 for a match, else near 0."""
        return kernel_products(texts, self.weights)

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top-scoring language and its share of the total positive score."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        scores = self.outputs(to_string_list(texts)).astype(np.float64)
        clipped_scores = np.maximum(scores, 1e-9)
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\p{L}"))
        predictions = np.array(self.languages)[scores.argmax(axis=1)]
        confidence = clipped_scores.max(axis=1) / clipped_scores.sum(axis=1)
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, confidence, 0.0
        )


def fit_language_model(
    docs: DataFrame, max_examples: int = 4_000, landmarks: int = 256, ridge: float = 0.1
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using up to ``max_examples`` rows balanced by language.

    Rows with a null language or no letters are ignored. If none remain, the model always predicts
    ``UNDETERMINED``. Raises ValueError if there are more languages than ``landmarks`` or
    ``max_examples``.
    """
    spark = docs.sparkSession
    labelled_df = docs.select("doc_id", "lang", sanitized_text())
    n_languages = max(1, labelled_df.agg(count_distinct("lang")).first()[0])
    if n_languages > min(landmarks, max_examples):
        raise ValueError(
            f"{n_languages} languages need at least as many landmarks and examples"
        )
    sample_df = stratified_sample(labelled_df, "lang", max_examples // n_languages)
    sample_df = materialize(
        sample_df.filter(col("text").rlike(r"\p{L}")).repartition(_TRAINING_TASKS)
    )

    def pack_features(batch: pa.RecordBatch) -> dict:
        bitmaps = (
            np.packbits(ngram_presence_matrix([text]) > 0).tobytes()
            for text in to_string_list(batch["text"])
        )
        return {"lang": batch["lang"], "marks": list(bitmaps)}

    landmarks_df = sample_df.filter(col("place") <= landmarks // n_languages)
    landmark_rows = sorted(
        map_text_batches(
            landmarks_df, pack_features, "lang string, marks binary"
        ).collect()
    )
    if not landmark_rows:
        return LanguageModel((), np.zeros((DIMENSION, 0), np.float32))
    languages = tuple(dict.fromkeys(row.lang for row in landmark_rows))
    broadcast_landmarks = spark.sparkContext.broadcast(
        b"".join(row.marks for row in landmark_rows)
    )

    def compute_normal_equations(batch: pa.RecordBatch) -> Iterator[dict]:
        kernel = kernel_products(
            to_string_list(batch["text"]), _unpack_normalised(broadcast_landmarks.value)
        ).astype(float)
        targets = np.array(to_string_list(batch["lang"]))[:, None] == np.array(
            languages
        )
        yield {"sums": [(kernel.T @ np.column_stack([kernel, targets])).tobytes()]}

    partial_sums = sorted(
        map_batches(sample_df, compute_normal_equations, "sums binary").collect()
    )
    sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
        len(landmark_rows), -1
    )
    gram, moments = np.hsplit(sums, [len(landmark_rows)])
    basis = _unpack_normalised(broadcast_landmarks.value)
    feature_map = nystrom_map(basis.T @ basis)
    regularised_gram = feature_map.T @ gram @ feature_map + ridge * np.eye(
        feature_map.shape[1]
    )
    coefficients = feature_map @ np.linalg.solve(
        regularised_gram, feature_map.T @ moments
    )
    return LanguageModel(languages, basis @ coefficients.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each input row.

    Predictions depend only on the text. Text that is null or has no letters is ``UNDETERMINED``
    with score 0. Ties go to the language that sorts first.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def classify_batch(batch: pa.RecordBatch) -> dict:
        languages, scores = broadcast_model.value.classify(batch["text"])
        return {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}

    texts_df = docs.select("doc_id", sanitized_text())
    return map_text_batches(
        texts_df, classify_batch, "doc_id long, lang_pred string, score double"
    )


def ngram_presence_matrix(texts: Sequence[str]) -> np.ndarray:
    """Return a binary matrix with one row per text and a 1 in the hash bin of each n-gram."""
    matrix = np.zeros((len(texts), DIMENSION), np.float32)
    for row, text in zip(matrix, texts):
        text = f" {text} "
        for start in range(0, len(text), _WINDOW_CHARS):
            window = code_points(text[start : start + _WINDOW_CHARS + LONGEST_GRAM - 1])
            letters = _letter_table().take(window)
            ngram_hashes = np.zeros_like(letters)
            for offset in range(min(LONGEST_GRAM, len(letters))):
                ngram_hashes = (
                    ngram_hashes[: len(letters) - offset] + letters[offset:]
                ) * _MULTIPLIER
                row[(ngram_hashes >> (32 - _HASH_BITS)).astype(np.intp)] = 1
    return matrix


def kernel_products(texts: Sequence[str], column_vectors: np.ndarray) -> np.ndarray:
    """Multiply the texts' L2-normalised presence vectors by ``column_vectors``."""
    products = []
    for start in range(0, len(texts), _TEXTS_PER_PRODUCT):
        matrix = ngram_presence_matrix(texts[start : start + _TEXTS_PER_PRODUCT])
        products.append(
            matrix @ column_vectors / np.sqrt(matrix.sum(axis=1, keepdims=True))
        )
    return np.concatenate(products)


def _unpack_normalised(marks: bytes) -> np.ndarray:
    """Unpack bit-packed presence vectors into L2-normalised columns."""
    bits = np.unpackbits(np.frombuffer(marks, np.uint8))
    matrix = bits.reshape(-1, DIMENSION).astype(np.float32)
    matrix /= np.sqrt(matrix.sum(axis=1, keepdims=True))
    return matrix.T


@functools.cache
def _letter_table() -> np.ndarray:
    """Build a code point lookup table: letters and marks map to lower case, the rest to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    normalised = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return code_points("".join(normalised))
