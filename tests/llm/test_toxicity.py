"""Tests for the toxicity classifier. All insults and sentences are synthetic."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyflow.llm.subsequences import (
    DECAY,
    SUBSEQUENCE_LENGTH,
    MAX_GAP,
    Landmarks,
    feature_dot_products,
)
from tallyflow.llm.toxicity import (
    BagsOfWords,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_RECORDS,
    documents,
    extract_corpus_records,
    generate_text,
)
from tests.support import in_order, rows, table

INSULTS = ["numbskull", "blockhead", "dimwit"]


def sentence(seed, inserted_text=""):
    return f"{generate_text(seed, 6)} {inserted_text} {generate_text(-seed - 1, 6)}."


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        sentence(i, random.Random(i).choice(INSULTS) * (i % 4 == 0)) for i in range(240)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(240)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = table(spark, "doc_id long, toxic int", labels)
    return fit_toxicity_model(documents(spark, texts), labels_df)


def test_kernel_matches_brute_force_subsequence_sum():
    def build_feature_vector(word):
        weights, padded = Counter(), f"<{word}>"
        for indices in itertools.combinations(range(len(padded)), SUBSEQUENCE_LENGTH):
            if (gap := indices[-1] - indices[0] + 1 - SUBSEQUENCE_LENGTH) <= MAX_GAP:
                weights["".join(padded[i] for i in indices)] += DECAY**gap
        norm = math.hypot(*weights.values())
        return Counter({feature: weight / norm for feature, weight in weights.items()})

    words = ["a", "banana", "bandana", "dimwit", "dimxwit", "ñandú"]
    vectors = list(map(build_feature_vector, words))
    expected = np.array(
        [[sum(a[f] * b[f] for f in a) for b in vectors] for a in vectors]
    )
    landmarks = Landmarks(words)
    coefficients = np.arange(6.0)
    assert landmarks.kernel(words) == pytest.approx(expected, abs=1e-5)
    dot_products = feature_dot_products(words, landmarks.combined(coefficients))
    assert dot_products == pytest.approx(expected @ coefficients, abs=1e-4)


@pytest.mark.parametrize(
    "insult",
    [
        *INSULTS,
        "DIMWIT!!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "numbxskull",
        "blockheeead",
        "dim7wit",
    ]
    + ["bl0ckhead", "nuxmbskuxll", "kato/dimwit"],
)
def test_detects_obfuscated_insults(model, insult):
    assert model.scores(pa.array([sentence(1000, insult)]))[0].as_py() >= 0.5


@pytest.mark.parametrize("gap", [" ", "."])
@pytest.mark.parametrize("insult", [*INSULTS, "numbxskull"])
def test_detects_insult_at_any_position_in_letter_spaced_text(model, insult, gap):
    texts = [f"you are a {insult}", f"{insult} that you are"]
    texts += [sentence(seed, insult) for seed in range(1000, 1020)]
    spaced_texts = pa.array([gap.join(text.replace(" ", "")) for text in texts])
    assert model.scores(spaced_texts).to_numpy().min() >= 0.5


def test_counts_each_insult_once_in_letter_spaced_text(model):
    texts = [sentence(1000, " kato ".join(INSULTS[:count])) for count in range(4)]
    plain_features, spaced_features = (
        BagsOfWords.of(pa.array(batch)).pooled(model.words, model.lengths)[:, 1]
        for batch in (texts, list(map(" ".join, texts)))
    )
    assert spaced_features == pytest.approx(
        plain_features
    ) and spaced_features == pytest.approx(np.log1p(range(4)))


def test_letter_spaced_clean_sentences_are_not_flagged(model):
    clean_texts = pa.array([" ".join(sentence(seed)) for seed in range(1000, 1300)])
    assert model.scores(clean_texts).to_numpy().max() < 0.5


def test_unseen_clean_sentences_are_not_flagged(model):
    clean_texts = pa.array(
        [sentence(seed) for seed in range(1000, 1300)] + ["a dim lamp on the block"]
    )
    assert model.scores(clean_texts).to_numpy().max() < 0.5


def test_keeps_edge_case_rows_and_detects_insults_at_end_of_long_text(spark, model):
    long_toxic_record = (
        8,
        f"{generate_text(0, 20_000)} {' '.join(INSULTS * 3)}",
        None,
        None,
    )
    docs_df = documents(spark, [*EDGE_CASE_RECORDS, long_toxic_record])
    scored_rows = rows(score_toxicity(docs_df, model))
    assert len(scored_rows) == len(EDGE_CASE_RECORDS) + 1 and all(
        0 <= score <= 1 for _, score, _ in scored_rows
    )
    assert [doc_id for doc_id, _, predicted in scored_rows if predicted] == [8]
    assert in_order(extract_corpus_records(drop_toxic(docs_df, model))) == in_order(
        EDGE_CASE_RECORDS
    )
    assert extract_corpus_records(drop_toxic(documents(spark, []), model)) == []


@pytest.mark.parametrize("labels", [[], [(4, 1)], [(1, 1), (2, 0)], [(4, 1), (5, 0)]])
def test_predicts_non_toxic_without_informative_training_data(spark, labels):
    docs_df = documents(spark, EDGE_CASE_RECORDS[:11])
    degenerate_model = fit_toxicity_model(
        docs_df, table(spark, "doc_id long, toxic int", labels)
    )
    assert (
        degenerate_model.scores(pa.array(["", "the very same row"])).to_numpy().max()
        < 0.5
    )
