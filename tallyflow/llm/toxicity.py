"""Toxicity classification with an SVM on a subsequence string kernel with Nyström landmarks.

A few insults make a sentence or a long document toxic, and a kernel over the whole text would dilute
that signal. The SVM therefore classifies words, and is trained from labelled texts as a
multiple-instance problem (Andrews, Tsochantaridis and Hofmann, 2002): words associated with the
toxic label are the positive instances, and the most similar harmless words are the negatives. No
word list is needed. A pooling model learns from the same labels how many insults make a text of a
given length toxic.

The kernel tolerates inserted and doubled letters. Words are also scored with their punctuation and
digits removed. Spaced-out or dotted letters have no word boundaries, so they are concatenated and
scanned with sliding windows that match the lengths of the learned insults.

Every row is scored on its full text, regardless of its id or any duplicates. A null text is treated
as empty and is not toxic. Empty input gives empty output, and the filter preserves all columns.
"""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from tallyflow.llm.batches import (
    DictionaryEncodedWords,
    apply_text_udf,
    lengths_to_offsets,
    sanitized_text,
    release_memory,
    to_string_list,
)
from tallyflow.llm.subsequences import (
    DIMENSION,
    Landmarks,
    encode_with_boundaries,
    feature_dot_products,
)
from tallyflow.llm.training import fit_svm, nystrom_map, stratified_sample
from tallyflow.session import materialize

THRESHOLD = 0.5
# Longer runs of letters are scored in overlapping windows of this length.
_MAX_WORD_LENGTH = 32
_MIN_SPACED_LETTERS = 3
_WINDOW_BATCH_SIZE = 50_000
# A word counts as one full insult at or above this margin, and fractionally below it.
_CONFIDENT_MARGIN = 0.5
# Maps a text-level margin of 1 to a score of 0.95.
_STEEPNESS = 1.5
# Kept small so that text length offsets an insult only when the labels clearly support it.
_DENSITY_SCALE = 0.2

_STEM_LENGTHS = (4, 5, 6, 8)
# A stem is suspect only if it is at least this many times as frequent in toxic texts as in clean ones.
_MIN_LIFT = 10
_MINING_PASSES = 3
_HARD_NEGATIVES_PER_PASS = 500
_MAX_INSULTS = 1_000
_OBFUSCATIONS_PER_INSULT = 4
_LONG_INSULT_LENGTH = 8
_POOLING_COST = 3.0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BagsOfWords:
    """Candidate words for a batch of texts: text ``owners[i]`` contains ``words[codes[i]]``.

    Codes from index ``n_written`` onward refer to windows over ``spaced``, the concatenated runs of
    spaced-out letters.
    """

    n_texts: int
    words: list[str]
    codes: np.ndarray
    owners: np.ndarray
    n_written: int
    spaced: list[str]
    spaced_owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> BagsOfWords:
        tokens = DictionaryEncodedWords.split(texts)
        forms = DictionaryEncodedWords.split(
            _normalise_tokens(tokens.vocabulary.cast(pa.string()))
        )
        token_forms = pa.LargeListArray.from_arrays(forms.offsets, forms.codes).take(
            tokens.codes
        )
        words, codes = to_string_list(forms.vocabulary), token_forms.values.to_numpy()
        text_ids = np.repeat(tokens.owners(), token_forms.value_lengths().to_numpy())

        is_single_letter = (pc.utf8_length(forms.vocabulary).to_numpy() == 1)[codes]
        continues_run = (
            is_single_letter[:-1]
            & is_single_letter[1:]
            & (text_ids[:-1] == text_ids[1:])
        )
        runs = np.flatnonzero(
            np.diff(continues_run, prepend=False, append=False)
        ).reshape(-1, 2)
        runs = runs[runs[:, 1] - runs[:, 0] + 1 >= _MIN_SPACED_LETTERS]
        spaced = [
            "".join(words[code] for code in codes[first : last + 1])
            for first, last in runs
        ]
        vocab_size, n_written = len(words), len(codes)
        spaced_text_ids = text_ids[runs[:, 0]]
        window_text_ids = []
        for text_id, windows in zip(spaced_text_ids, map(_sliding_windows, spaced)):
            words += windows
            window_text_ids += [text_id] * len(windows)
        codes = np.append(codes, np.arange(vocab_size, len(words), dtype=codes.dtype))
        text_ids = np.append(text_ids, np.array(window_text_ids, np.int32))
        return cls(
            len(texts), words, codes, text_ids, n_written, spaced, spaced_text_ids
        )

    def pooled(self, word_model: LinearModel, lengths: tuple[int, ...]) -> np.ndarray:
        """Return pooled features per text: maximum insult weight, log count and log density."""
        margins = _margins(self.words, word_model)
        hits = np.flatnonzero((margins > 0)[self.codes[: self.n_written]])
        run_ids, run_margins = _find_insults_in_runs(self.spaced, word_model, lengths)
        text_ids = np.append(self.owners[hits], self.spaced_owners[run_ids])
        weights = np.minimum(
            np.append(margins[self.codes[hits]], run_margins) / _CONFIDENT_MARGIN, 1.0
        )
        max_weights = np.zeros(self.n_texts)
        insult_counts = np.bincount(text_ids, weights, self.n_texts)
        np.maximum.at(max_weights, text_ids, weights)
        per_mille = (
            1000
            * insult_counts
            / np.maximum(np.bincount(self.owners, minlength=self.n_texts), 1)
        )
        return np.column_stack(
            [max_weights, np.log1p(insult_counts), _DENSITY_SCALE * np.log1p(per_mille)]
        )


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level classifier and a text-level pooling model.

    The weights of ``words`` are a linear combination of the landmarks' feature vectors.
    ``lengths`` holds the lengths of the learned insults and their obfuscated variants.
    """

    words: LinearModel
    pooling: LinearModel
    lengths: tuple[int, ...] = ()

    def scores(self, texts: pa.Array) -> pa.Array:
        margins = (
            BagsOfWords.of(texts).pooled(self.words, self.lengths)
            @ self.pooling.weights
        )
        return pa.array((1 + np.tanh(_STEEPNESS * (margins + self.pooling.bias))) / 2)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 2_000,
    max_bytes: int = 4_000_000,
    landmarks: int = 384,
    cost: float = 20.0,
) -> ToxicityModel:
    """Train a model on the sentences or documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_examples`` texts and ``max_bytes`` bytes per class are collected to the driver for
    training. Texts larger than a tenth of ``max_bytes`` are skipped. Null labels and labels without
    a document are ignored, conflicting labels resolve to toxic, and documents are deduplicated by
    id. If either class has no examples, the model predicts every text as non-toxic.
    """
    grouped_labels = labels.where(col("toxic").isin(0, 1)).groupBy("doc_id")
    sampled_labels = stratified_sample(
        grouped_labels.agg(F.max("toxic").alias("toxic")), "toxic", max_examples
    )
    text_bytes = octet_length("text")
    sample_df = (
        docs.select("doc_id", sanitized_text())
        .join(broadcast(materialize(sampled_labels)), "doc_id")
        .where(10 * text_bytes <= max_bytes)
        .groupBy("toxic", "place")
        .agg(F.max("text").alias("text"))
        .withColumn(
            "used", F.sum(text_bytes).over(Window.partitionBy("toxic").orderBy("place"))
        )
        .where(col("used") <= max_bytes)
    )
    examples = sample_df.toArrow().sort_by(
        [("place", "ascending"), ("toxic", "ascending")]
    )
    is_toxic = examples["toxic"].to_numpy() == 1
    return fit_on_texts(examples["text"].combine_chunks(), is_toxic, landmarks, cost)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` for each input row.

    ``predicted`` is 1 when the score is at least ``THRESHOLD``. The score depends only on the text.
    All texts without an insult, including empty ones, get the same low score.
    """
    scored_df = docs.select(
        "doc_id", _score_column(docs.sparkSession, model).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below ``THRESHOLD``, including empty texts and duplicates."""
    return docs.where(_score_column(docs.sparkSession, model) < THRESHOLD)


def fit_on_texts(
    texts: pa.Array, is_toxic: np.ndarray, landmarks: int = 384, cost: float = 20.0
) -> ToxicityModel:
    """Fit the word classifier with hard negative mining, then fit the pooling model."""
    bags = BagsOfWords.of(texts)
    release_memory()
    toxic_freq, clean_freq = _document_frequencies(bags, is_toxic)
    is_suspect = _has_suspect_stem(bags.words, toxic_freq, clean_freq)
    insult_ids = _top_k(
        np.flatnonzero(is_suspect & (toxic_freq > clean_freq)), toxic_freq, _MAX_INSULTS
    )
    clean_ids = np.flatnonzero(~is_suspect & (clean_freq > 0))
    if not (len(insult_ids) and len(clean_ids)):
        return ToxicityModel(
            LinearModel(np.zeros(DIMENSION, np.float32), -1),
            LinearModel(np.zeros(3), -1),
        )

    words = np.array(bags.words, object)
    margins = clean_freq
    hard_negatives = clean_ids[:0]
    for _ in range(_MINING_PASSES):
        hard_negatives = np.union1d(
            hard_negatives, _top_k(clean_ids, margins, _HARD_NEGATIVES_PER_PASS)
        )
        ranked_negatives = _top_k(hard_negatives, margins, len(hard_negatives))
        word_model = _fit_word_classifier(
            list(words[insult_ids]), list(words[ranked_negatives]), landmarks, cost
        )
        margins = _margins(bags.words, word_model)
    forms = (
        form
        for word in words[insult_ids]
        for form in (word, *_generate_obfuscations(word, word))
    )
    lengths = tuple(sorted(set(map(len, forms))))
    return ToxicityModel(
        word_model, _fit_pooling(bags.pooled(word_model, lengths), is_toxic), lengths
    )


def _margins(words: list[str], word_model: LinearModel) -> np.ndarray:
    return feature_dot_products(words, word_model.weights) + word_model.bias


def _find_insults_in_runs(
    runs: list[str], word_model: LinearModel, lengths: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and margin of each insult found in the runs of letters.

    Scores every window whose size is in ``lengths``, plus each whole run short enough to be a word.
    Overlaps are resolved by non-maximum suppression: the window with the largest margin is kept.
    """
    letters = "".join(runs)
    offsets = lengths_to_offsets(np.fromiter(map(len, runs), np.int64))
    windows = (
        (start, start + size)
        for run_start, run_end in itertools.pairwise(offsets.tolist())
        for size in (
            {*lengths, run_end - run_start}
            if run_end - run_start <= _MAX_WORD_LENGTH
            else lengths
        )
        for start in range(run_start, run_end - size + 1)
    )
    hits = []
    while batch := list(itertools.islice(windows, _WINDOW_BATCH_SIZE)):
        margins = _margins([letters[start:stop] for start, stop in batch], word_model)
        hits += ((margins[i], *batch[i]) for i in np.flatnonzero(margins > 0))

    is_covered = np.zeros(len(letters), bool)
    match_margins = np.zeros(len(letters), np.float32)
    for margin, start, stop in sorted(hits, reverse=True):
        if not is_covered[start:stop].any():
            is_covered[start:stop], match_margins[start] = True, margin
    starts = np.flatnonzero(match_margins)
    return np.searchsorted(offsets, starts, "right") - 1, match_margins[starts]


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return apply_text_udf(
        spark, lambda texts: broadcast_model.value.scores(texts), "double"
    )


def _normalise_tokens(tokens: pa.Array) -> pa.Array:
    """Map each token to its lowercase letter runs and their concatenation, separated by spaces."""
    runs = pc.replace_substring_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+", " ")
    runs = pc.ascii_trim_whitespace(runs)
    joined = pc.replace_substring(runs, " ", "")
    forms = pc.if_else(
        pc.equal(runs, joined), runs, pc.binary_join_element_wise(runs, joined, " ")
    )
    is_long = pc.greater(pc.utf8_length(joined), _MAX_WORD_LENGTH)
    windowed_forms = [
        " ".join(window for word in form.split() for window in _sliding_windows(word))
        for form in to_string_list(forms.filter(is_long))
    ]
    return pc.replace_with_mask(forms, is_long, pa.array(windowed_forms, pa.string()))


def _sliding_windows(word: str) -> list[str]:
    step = _MAX_WORD_LENGTH // 2
    return [
        word[i : i + _MAX_WORD_LENGTH] for i in range(0, max(len(word) - step, 1), step)
    ]


def _top_k(indices: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    return indices[np.argsort(-values[indices], kind="stable")[:k]]


def _document_frequencies(bags: BagsOfWords, is_toxic: np.ndarray) -> list[np.ndarray]:
    """Return each word's document frequency in toxic texts and in clean texts.

    Near-duplicates of earlier texts are excluded, because their rare words would otherwise look
    significant.
    """
    ngram_hashes = np.zeros(len(bags.codes), np.uint64)
    for lag in range(4):
        ngram_hashes = (
            ngram_hashes + np.roll(bags.codes, lag).astype(np.uint64)
        ) * _HASH_MULTIPLIER
    new_ngrams = np.bincount(
        bags.owners[~pd.Index(ngram_hashes).duplicated()], minlength=bags.n_texts
    )
    total_ngrams = np.bincount(bags.owners, minlength=bags.n_texts)
    is_included = (2 * new_ngrams >= total_ngrams)[bags.owners]
    pair_keys = np.sort(
        bags.codes[is_included].astype(np.int64) * bags.n_texts
        + bags.owners[is_included]
    )
    codes, text_ids = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], bags.n_texts
    )
    return [
        np.bincount(codes[is_toxic[text_ids] == label], minlength=len(bags.words))
        for label in (1, 0)
    ]


def _has_suspect_stem(
    words: list[str], toxic_freq: np.ndarray, clean_freq: np.ndarray
) -> np.ndarray:
    """Flag words with a stem significantly associated with the toxic label (Bonferroni-corrected).

    Stems are selected greedily by score, and the words of a selected stem are excluded from later
    rounds. This avoids flagging harmless words that merely share a stem with an insult.
    """
    is_suspect = np.zeros(len(words), bool)
    if not (toxic_freq.any() and clean_freq.any()):
        return is_suspect
    base_rate = toxic_freq.sum() / (toxic_freq.sum() + clean_freq.sum())

    def score_stems(
        word_ids: np.ndarray, stem_ids: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return each stem's log-likelihood ratio (0 if its lift is too low) and the test count."""
        toxic_counts, clean_counts = (
            np.bincount(stem_ids, freq[word_ids]) for freq in (toxic_freq, clean_freq)
        )
        has_min_lift = (
            toxic_counts * (1 - base_rate) >= _MIN_LIFT * clean_counts * base_rate
        )
        scores = (
            _log_likelihood_ratio(toxic_counts, clean_counts, base_rate) * has_min_lift
        )
        return scores, np.count_nonzero(toxic_counts > 1)

    # The significance threshold only increases, so stems below it can be pruned early.
    candidates, total_tests, stem_offset = [], 2, 0
    for word_ids, stem_ids in _stems(words):
        scores, n_tests = score_stems(word_ids, stem_ids)
        total_tests += n_tests
        is_candidate = (scores >= math.log(total_tests))[stem_ids]
        candidates.append(
            np.array([word_ids[is_candidate], stem_ids[is_candidate] + stem_offset])
        )
        stem_offset += len(scores)

    (word_ids, stem_ids), threshold = np.hstack(candidates), math.log(total_tests)
    while len(stem_ids):
        stem_ids = np.unique(stem_ids, return_inverse=True)[1]
        scores, _ = score_stems(word_ids, stem_ids)
        if scores.max() >= threshold:
            is_suspect[word_ids[stem_ids == scores.argmax()]] = True
        remaining = ~is_suspect[word_ids] & (scores >= threshold)[stem_ids]
        word_ids, stem_ids = word_ids[remaining], stem_ids[remaining]
    return is_suspect


def _stems(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word ids and stem ids of all character n-grams, for each of ``_STEM_LENGTHS``."""
    letters, offsets = encode_with_boundaries(words)
    word_ids = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
    hashes = np.zeros(len(letters), np.uint64)
    for shift in range(min(max(_STEM_LENGTHS), len(letters))):
        hashes = hashes[: len(letters) - shift]
        hashes += letters[shift:]
        hashes *= _HASH_MULTIPLIER
        if shift + 1 in _STEM_LENGTHS:
            within_word = word_ids[: len(hashes)] == word_ids[shift:]
            yield word_ids[shift:][within_word], pd.factorize(hashes[within_word])[0]


def _log_likelihood_ratio(
    successes: np.ndarray, failures: np.ndarray, base_rate: float
) -> np.ndarray:
    trials = np.maximum(successes + failures, 1)
    outcomes = ((successes, base_rate), (failures, 1 - base_rate))
    return sum(
        count * np.log(np.maximum(count, 1) / (trials * rate))
        for count, rate in outcomes
    )


def _fit_word_classifier(
    insults: list[str], negatives: list[str], landmarks: int, cost: float
) -> LinearModel:
    """Fit an SVM separating insults from negatives, with the first words of each as landmarks.

    The training set is augmented with obfuscated insults as positives and insult halves as negatives.
    """
    landmark_words = insults[: landmarks // 2]
    landmark_words += negatives[: landmarks - len(landmark_words)]
    basis = Landmarks(landmark_words)
    projection = nystrom_map(basis.kernel(landmark_words))

    obfuscated = [
        form
        for word in insults
        for form in _generate_obfuscations(word, "".join(landmark_words))
    ]
    halves = {
        half for w in insults for half in (w[: (len(w) + 1) // 2], w[len(w) // 2 :])
    }
    groups = [insults, obfuscated, negatives, sorted(halves.difference(insults))]
    sizes = list(map(len, groups))
    labels = np.repeat([1.0, 1.0, -1.0, -1.0], sizes)
    costs = np.repeat([cost, cost / _OBFUSCATIONS_PER_INSULT] * 2, sizes)
    weights, bias = fit_svm(basis.kernel(sum(groups, [])) @ projection, labels, costs)
    return LinearModel(basis.combined(projection @ weights), bias)


def _fit_pooling(features: np.ndarray, is_toxic: np.ndarray) -> LinearModel:
    """Fit an SVM with non-negative weights, so that an extra insult never lowers a score."""
    labels = np.where(is_toxic, 1.0, -1.0)
    costs = np.full(len(is_toxic), _POOLING_COST)
    for _ in range(features.shape[1]):
        weights, bias = fit_svm(features, labels, costs)
        if weights.min() >= 0:
            break
        features = features * (weights > weights.min())
    # Cap the bias so that a text without insults stays below the threshold at any class balance.
    return LinearModel(np.maximum(weights, 0), min(bias, -0.5))


def _generate_obfuscations(word: str, alphabet: str) -> Iterator[str]:
    """Yield deterministic variants of a word with one letter inserted, or up to two if it is long."""
    rng = random.Random(word)
    for i in range(_OBFUSCATIONS_PER_INSULT):
        letters = list(word)
        for _ in range(1 + (i % 2 and len(word) >= _LONG_INSULT_LENGTH)):
            letters.insert(rng.randrange(1, max(len(letters), 2)), rng.choice(alphabet))
        yield "".join(letters)
