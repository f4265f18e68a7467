import math
import re

import numpy as np
import pytest

from tallyflow.llm import language
from tallyflow.llm.language import (
    fit_language_model,
    identify_languages,
    ngram_presence_matrix,
)
from tallyflow.llm.training import fit_svm, stratified_sample
from tests.llm.corpus import EDGE_CASE_RECORDS, documents, generate_text
from tests.support import column, rows

SYLLABLES = {
    "aa": "ka to mi ren sul ba".split(),
    "bb": "ka ne dor vi lu ot".split(),
    "cc": "жи ло на ве ру".split(),
}
EXAMPLES = [
    (100 * lang_index + i, generate_text(i, 30, syllables), lang, "web")
    for lang_index, (lang, syllables) in enumerate(SYLLABLES.items())
    for i in range(8)
]


def build_normalized_vectors(texts):
    matrix = ngram_presence_matrix(texts).astype(float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def model(spark):
    invalid_records = [
        (900, None, "aa", None),
        (901, "123", "dd", None),
        (902, "kato", None, None),
    ]
    return fit_language_model(documents(spark, EXAMPLES + invalid_records))


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        padded = re.sub(r"[\W\d]", " ", f" {text.lower()} ")
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    texts = ["Banana, banana!", "Ananas 12 übén"]
    (left, right), vectors = map(extract_ngrams, texts), build_normalized_vectors(texts)
    expected = len(left & right) / math.sqrt(len(left) * len(right))
    assert vectors[0] @ vectors[1] == pytest.approx(expected)


def test_windowing_does_not_truncate_long_text(monkeypatch):
    text = generate_text(0, 200) + " qzx"
    expected = ngram_presence_matrix([text])
    monkeypatch.setattr(language, "_WINDOW_CHARS", 7)
    assert (ngram_presence_matrix([text]) == expected).all()


def test_matches_exact_kernel_ridge_when_all_examples_are_landmarks(model):
    train_vectors = build_normalized_vectors([text for _, text, *_ in EXAMPLES])
    test_texts = [generate_text(9, 20), "жило наве"]
    targets = [[lang == name for name in SYLLABLES] for _, _, lang, _ in EXAMPLES]
    dual_coef = np.linalg.solve(
        train_vectors @ train_vectors.T + 0.1 * np.eye(len(train_vectors)), targets
    )
    assert model.languages == tuple(SYLLABLES)
    assert model.outputs(test_texts) == pytest.approx(
        build_normalized_vectors(test_texts) @ train_vectors.T @ dual_coef, abs=1e-3
    )


def test_classifies_unseen_short_texts_with_few_landmarks(spark):
    small_model = fit_language_model(
        documents(spark, EXAMPLES), max_examples=18, landmarks=9
    )
    texts = [
        generate_text(50 + i, 6, syllables)
        for syllables in SYLLABLES.values()
        for i in range(20)
    ]
    predicted = column(
        identify_languages(documents(spark, texts), small_model), "lang_pred", "doc_id"
    )
    assert predicted == [lang for lang in SYLLABLES for _ in range(20)]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = rows(identify_languages(documents(spark, EDGE_CASE_RECORDS), model))
    assert len(predictions) == len(EDGE_CASE_RECORDS) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    undetermined = [
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    ]
    assert undetermined == [(doc_id, 0) for doc_id in (1, 2, 3, 2**63 - 1)]
    assert rows(identify_languages(documents(spark, []), model)) == []


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert rows(identify_languages(documents(spark, ["kato"]), empty_model)) == [
        (0, "und", 0)
    ]


def test_stratified_sample_respects_limit_with_duplicate_ids(spark):
    records = [(1, f"text {i}", "hot", "web") for i in range(50)] + EXAMPLES[:2]
    labelled_df = documents(spark, records).select("doc_id", "text", "lang")
    sample_df = stratified_sample(labelled_df, "lang", 3)
    assert rows(sample_df.groupBy("lang").count()) == [("aa", 2), ("hot", 3)]


def test_svm_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 5))
    costs = rng.uniform(0.1, 10, 200)
    labels = np.sign(features[:, 0] + 0.5 + rng.normal(0, 0.3, 200))
    weights, bias = fit_svm(features, labels, costs)
    dual_coef = costs * labels * np.maximum(0, 1 - labels * (features @ weights + bias))
    assert weights == pytest.approx(dual_coef @ features, abs=1e-4)
    assert dual_coef.sum() == pytest.approx(0, abs=1e-4)
