import pytest
from pyspark.sql import functions as F

from cohortspark.llm import fingerprints
from cohortspark.llm.fingerprints import fingerprint_documents
from cohortspark.runtime import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    prose,
    with_extra_columns,
    split_words,
)


def reference_shingles(text):
    words = split_words(text)
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def exact(left_text, right_text):
    left = reference_shingles(left_text)
    right = reference_shingles(right_text)
    intersection_size = len(left & right)
    jaccard = intersection_size / len(left | right) if left | right else 1
    return jaccard, intersection_size / len(left) if left else 1, len(left)


def compute_sketch_estimates(spark, pairs, k):
    pairs_df = create_local_dataframe(spark, pairs, "text string, other string")
    sketches_df = fingerprint_documents(
        fingerprint_documents(pairs_df, k), k, text="other", output="its"
    )
    left_sketch = F.col("sketch")
    right_sketch = F.col("its")
    return sketches_df.select(
        fingerprints.estimate_jaccard(left_sketch, right_sketch, k),
        fingerprints.estimate_containment(left_sketch, right_sketch, k),
        fingerprints.estimate_distinct_shingles(left_sketch, k),
    ).collect()


def test_estimates_are_exact_for_short_and_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 40),
        f"{prose(1, 30)} {prose(2, 20)}",
        "ab c",
        "a bc",
        "x " * 99,
    ]
    pairs = [(left, right) for left in texts for right in texts]
    for pair, actual in zip(pairs, compute_sketch_estimates(spark, pairs, 128)):
        assert actual == pytest.approx(exact(*pair)), pair


def test_estimates_are_within_tolerance_for_long_texts(spark):
    words = prose(1, 60_000).split()
    full_text = " ".join(words)
    suffix = prose(2, 10_000)
    pairs = [
        (" ".join([*words[:size], suffix]), full_text) for size in (0, 20_000, 60_000)
    ]
    for pair, actual in zip(pairs, compute_sketch_estimates(spark, pairs, 1024)):
        assert actual[:2] == pytest.approx(exact(*pair)[:2], abs=0.06)
        assert actual[2] == pytest.approx(exact(*pair)[2], rel=0.1)


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = prose(1, 1_000).split()
    chunks = [(1, " ".join(words[start : start + 504])) for start in (0, 500, 500)]
    sketches_df = fingerprint_documents(
        documents(spark, [*chunks, (None, " ".join(words)), (2, None)])
    )
    merged = dict(fingerprints.merge_sketches(sketches_df, ["doc_id"]).collect())
    assert merged[1] == merged[None] and len(merged[1]) == 128 and merged[2] == []
    merged_pair_df = sketches_df.filter("doc_id = 1").agg(
        fingerprints.merge(F.min("sketch"), F.max("sketch"))
    )
    assert merged_pair_df.first()[0] == merged[1]


def test_hex_fingerprint_normalizes_whitespace_without_python_udfs(spark):
    docs_df = with_extra_columns(
        documents(spark, [(1, "a b  c"), (1, "a\nb c"), (None, "a b c")]), "sketch"
    )
    result_df = fingerprint_documents(docs_df).select(
        fingerprints.sketch_to_hex(F.col("sketch"))
    )
    assert_no_python_udfs(result_df)
    assert [len(value) for (value,) in set(result_df.collect())] == [16]


def test_empty_input_returns_no_rows(spark):
    sketches_df = fingerprint_documents(documents(spark, []))
    assert (
        sketches_df.collect()
        == fingerprints.merge_sketches(sketches_df, ["doc_id"]).collect()
        == []
    )
