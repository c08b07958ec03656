import random
from collections import Counter

import pytest

from cohortspark.llm import jobs
from cohortspark.llm.quality import QualityRule, assess_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    sorted_rows,
    documents,
    get_physical_plan,
    prose,
    read_stored_rows,
    with_extra_columns,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def make_sentence(seed, n_words):
    return f"The {prose(seed, n_words - 2)} of"


def test_counts_match_reference_on_edge_case_and_very_long_texts(spark):
    rng = random.Random(0)
    fragments = ["a", "a\x01", "b", "1", "#", " ", " ", " ", "\n", "\r\n", "é"]
    texts = [*EDGE_CASE_TEXTS, "go " * 150_000, prose(1, 100_000), "a b c", "a a a a"]
    texts += ["".join(rng.choices(fragments, k=150)) for _ in range(100)]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    result = assess_quality(documents(spark, rows)).select("doc_id", *COUNT_COLUMNS)
    assert sorted_rows(result.collect()) == sorted_rows(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )


def test_each_rule_at_its_threshold(spark):
    phrase = prose(9, 25)
    cases = [
        (make_sentence(1, 50), []),
        (make_sentence(1, 49), ["too_short"]),
        (f"{phrase} {make_sentence(1, 50)} {phrase}", []),
        (f"{phrase} {make_sentence(1, 49)} {phrase}", ["repeated_phrases"]),
        ("#####" + make_sentence(1, 50), []),
        ("######" + make_sentence(1, 50), ["many_symbols"]),
        (prose(1, 60, "xyzqkw"), ["few_stop_words"]),
        (f"{make_sentence(1, 50)} {'x' * 400}", ["odd_word_length"]),
        ("\n".join(f"- {make_sentence(n, 10)}" for n in range(6)), ["bullet_list"]),
        (make_sentence(1, 50).replace(" ", "\n"), ["short_lines"]),
        (make_sentence(1, 50) + "\nmore" * 4, ["repeated_lines"]),
    ]
    result = assess_quality(
        documents(spark, enumerate(text for text, _ in cases))
    ).sort("doc_id")
    actual = [(row.failed_rules, row.kept) for row in result.collect()]
    assert actual == [(failed, not failed) for _, failed in cases]


def test_custom_quality_rules(spark):
    docs = with_extra_columns(
        documents(spark, [(1, "a b"), (2, "a b c")]), "kept", "fields", "n_words"
    )
    result = (
        assess_quality(docs, [("too_long", "n_words", None, 2)])
        .sort("doc_id")
        .collect()
    )
    assert [(row.kept, row.fields) for row in result] == [
        (True, "extra"),
        (False, "extra"),
    ]
    assert assess_quality(docs, []).filter("kept").count() == 2
    with pytest.raises(ValueError, match="Unknown measures"):
        assess_quality(docs, [QualityRule("odd", "colour", 1)])


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).collect() == []


def test_job_runs_in_single_pass_and_matches_labels(spark, medium_dir):
    df = jobs.quality_rules(spark, medium_dir)
    assert_no_python_udfs(df)
    assert "Exchange" not in get_physical_plan(df)
    assert get_physical_plan(df).count("sort_array") == 1
    result = {row.doc_id: row for row in df.collect()}
    for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text"):
        counts, row = reference_counts(text), result[doc_id]
        assert row[1:7] == (*counts, counts[0] < 50 or 2 * counts[4] > counts[0])
    labels = read_stored_rows(medium_dir, "labels", "doc_id", "quality")
    outcomes = [
        (label, result[doc_id].kept)
        for doc_id, label in labels
        if not result[doc_id].base_failed
    ]
    confusion_matrix = Counter(outcomes)
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]
