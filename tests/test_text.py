import random
import re
from collections import Counter

import pytest

from tallyflow.operators import text
from tallyflow.plans.text_reports import run_stage_report, run_word_counts
from tallyflow.queries.text import approx_frequent_words
from tallyflow.queries.text_sql import LIVE_WORD_COUNTS
from tallyflow.sources.corpus import read_corpus
from tests.awkward_data import TEXTS
from tests.support import column, rows, run_sql, table

SAMPLE = "Red fox, red hen.\nIt’s Größe? Fox… yes!! ---."


def texts(spark, *contents):
    return table(spark, "id int, text string", enumerate(contents))


def test_stage_report(spark):
    report = text.stage_report(texts(spark, SAMPLE), "id")
    _, row_numbers, inputs, sentences, counts, occurrences, totals = zip(*rows(report))
    assert row_numbers == tuple(range(1, 10))
    assert inputs == (SAMPLE, *[""] * 8)
    assert sentences[:4] == ("Red fox, red hen", "It’s Größe? Fox… yes", "---", "")
    assert counts[:3] == (
        "fox, 1, hen, 1, red, 2",
        "fox, 1, größe, 1, it, 1, s, 1, yes, 1",
        "",
    )
    assert " ".join(occurrences) == "red red fox fox hen it s größe yes"
    assert totals == (
        "fox, 2",
        "größe, 1",
        "hen, 1",
        "it, 1",
        "red, 2",
        "s, 1",
        "yes, 1",
        "",
        "",
    )


def test_blank_text_has_one_report_row_and_no_sentences(spark):
    blank_df = texts(spark, None, "", " . ")
    assert rows(text.stage_report(blank_df, "id"), "id", "row_no") == [
        (0, 1),
        (1, 1),
        (2, 1),
    ]
    assert rows(text.split_sentences(blank_df, "id")) == []


def test_sentences_split_only_on_periods_and_exclamation_marks(spark):
    sentences = text.split_sentences(texts(spark, "a? b… c\nd 3.5!.! \u3000e\t"), "id")
    assert column(sentences, "sentence", by="sentence_no") == ["a? b… c\nd 3", "5", "e"]


def test_word_counts_match_python_reference(spark):
    expected = []
    for index, content in enumerate(TEXTS):
        words = re.findall(r"\w+", (content or "").lower())
        expected += [
            (index, word, n, words.index(word) + 1)
            for word, n in Counter(words).items()
        ]
    assert rows(text.text_word_counts(texts(spark, *TEXTS), "id")) == sorted(expected)


def test_very_long_sentence_is_not_truncated(spark):
    long_df = texts(spark, " ".join(f"w{i % 50_000}" for i in range(150_000)))
    for counts in (
        text.text_word_counts(long_df, "id"),
        text.sentence_word_counts(long_df, "id"),
    ):
        assert rows(counts.groupBy("occurrences").count()) == [(3, 50_000)]
    assert text.stage_report(long_df, "id").count() == 150_000


def assert_frequent_word_error_bounds(estimates, exact_counts):
    total = sum(exact_counts.values())
    approx_counts = {row.word: row.approx_occurrences for row in estimates}
    assert {row.total_words for row in estimates} == {total}
    assert {
        word for word, n in exact_counts.items() if n * 1000 >= total
    } <= approx_counts.keys()
    for word, estimate in approx_counts.items():
        assert exact_counts[word] * 2000 >= total
        assert 0 <= estimate - exact_counts[word] <= total / 2000


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    words = [f"rare{i}" for i in range(250_000)]
    words += [f"common{n}" for n in range(100, 700, 5) for _ in range(n)]
    random.Random(1).shuffle(words)
    corpus = texts(spark, None, *(" ".join(words[i::40]) for i in range(40)))
    assert_frequent_word_error_bounds(
        text.find_frequent_words(corpus).collect(), Counter(words)
    )


def test_frequent_words_on_sample_data(spark, data_dir):
    exact = run_sql(data_dir, LIVE_WORD_COUNTS).to_pydict()
    estimates = approx_frequent_words(spark, data_dir).collect()
    assert_frequent_word_error_bounds(
        estimates, dict(zip(exact["word"], exact["occurrences"]))
    )


def test_frequent_words_is_empty_when_input_has_no_words(spark):
    assert rows(text.find_frequent_words(texts(spark, None, "..."))) == []


@pytest.fixture
def corpus(tmp_path):
    (tmp_path / "corpus" / "more").mkdir(parents=True)
    (tmp_path / "corpus" / "a.txt").write_text(
        "Zebra null\nÄpfel 007. zebra", encoding="utf-8"
    )
    (tmp_path / "corpus" / "more" / "b.txt").write_text("ant", encoding="utf-8")
    return str(tmp_path / "corpus")


def test_word_count_job_writes_sorted_csv_and_overwrites(spark, corpus, tmp_path):
    for _ in range(2):
        counts = run_word_counts(spark, corpus, str(tmp_path))
    files = sorted((tmp_path / "word_counts.csv").glob("*.csv"))
    lines = [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]
    assert lines == [
        "word,occurrences",
        "007,1",
        "ant,1",
        "null,1",
        "zebra,2",
        "äpfel,1",
    ]
    assert rows(counts) == [
        ("007", 1),
        ("ant", 1),
        ("null", 1),
        ("zebra", 2),
        ("äpfel", 1),
    ]


def test_stage_report_job_reads_whole_files_and_overwrites(spark, corpus, tmp_path):
    run_stage_report(texts(spark, SAMPLE), "id", str(tmp_path))
    report = run_stage_report(read_corpus(spark, corpus), "file", str(tmp_path))
    sentences = {row.sentence for row in report.collect()}
    assert sentences == {"Zebra null\nÄpfel 007", "zebra", "ant", ""}
