import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyflow.llm.quality import (
    BASE_COUNTS,
    adaptive_quartiles,
    compute_text_metrics,
    evaluate_quality,
    sketch_signals,
)
from tests.llm.corpus import EDGE_CASE_RECORDS, documents, generate_text
from tests.support import in_order, get_physical_plan, rows

LONG_SYLLABLES = "krawel tomisch rensult banedor vilumen schaft".split()


def compute_reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (*counts, len(words) < 50 or 2 * len(repeated_positions) > len(words))


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab#   \n\n\t\x0b ", k=n)) for n in range(0, 400, 7)]
    texts += [
        "a a a",
        "a a a a",
        "x\n\nx\n \n \nx\r\nx",
        generate_text(1, 49),
        generate_text(1, 50),
    ]
    texts += [
        f"{generate_text(2, 25)} {generate_text(3, num_words)} {generate_text(2, 25)}"
        for num_words in (49, 50)
    ]
    records = EDGE_CASE_RECORDS + [
        (100 + i, text, "en", "web") for i, text in enumerate(texts)
    ]
    actual = rows(
        compute_text_metrics(documents(spark, records)),
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
    )
    assert actual == in_order(
        (i, *compute_reference_counts(text or "")) for i, text, *_ in records
    )


def test_text_metrics_use_no_python_udf_or_shuffle(spark, capsys):
    plan = get_physical_plan(
        compute_text_metrics(documents(spark, EDGE_CASE_RECORDS[:2]).coalesce(1)),
        capsys,
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_sketch_quartiles_are_accurate_and_small_groups_fall_back_to_parent(spark):
    rng = random.Random(1)
    group_sizes = {("en", "web"): 90, ("en", None): 5, (None, "web"): 4}
    records = [
        (0, " ".join(f"{i}{'x' * padding}" for i in range(10, 70)), *group)
        for group, size in group_sizes.items()
        for padding in rng.choices(range(60), k=size)
    ]
    sketch_dfs = (
        sketch_signals(compute_text_metrics(documents(spark, records[i::2])))
        for i in (0, 1)
    )
    actual = adaptive_quartiles(next(sketch_dfs).union(next(sketch_dfs))).collect()
    pooled_records = {
        ("en", "web"): records[:90],
        ("en", None): records[:95],
        (None, "web"): records,
    }
    assert len(actual) == len(pooled_records)
    for lang, source, quartiles in actual:
        lengths = [len(text.split()[0]) for _, text, *_ in pooled_records[lang, source]]
        expected = np.quantile(lengths, [0.25, 0.75], method="inverted_cdf")
        assert list(quartiles["word_length"]) == pytest.approx(expected, rel=0.0101)


def test_outlier_thresholds_are_computed_per_group(spark):
    def generate_code_like_text(seed):
        return generate_text(seed, 80).replace(" ", "& ")

    records = [(i, generate_text(i, 80), "en", "web") for i in range(60)]
    records += [
        (100 + i, generate_text(i, 80, LONG_SYLLABLES), "de", "web") for i in range(60)
    ]
    records += [(200 + i, generate_code_like_text(i), "en", None) for i in range(60)]
    outliers = [
        (901, generate_text(0, 80, LONG_SYLLABLES), "en", "web"),
        (902, generate_code_like_text(0), "en", "web"),
    ]
    quality_df = evaluate_quality(documents(spark, records + outliers))
    dropped = rows(quality_df.where("NOT kept"), "doc_id", "base_failed", "faults")
    assert dropped == [(901, False, ["word_length"]), (902, False, ["symbols"])]


@pytest.mark.parametrize(
    "records",
    [EDGE_CASE_RECORDS, EDGE_CASE_RECORDS[:3], []],
    ids=["odd", "wordless", "none"],
)
def test_returns_quality_result_for_every_row(spark, records):
    actual = rows(evaluate_quality(documents(spark, records)), "doc_id", "kept")
    assert actual == in_order((doc_id, doc_id == 6) for doc_id, *_ in records)
