from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.llm import jobs
from cohortspark.llm.domains import DomainClassifier
from cohortspark.llm.mixing import fit_mixture
from cohortspark.runtime import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    prose,
    read_stored_rows,
    with_extra_columns,
)

DOMAIN_ALPHABETS = {"news": "ab", "code": "xy"}


def fit_classifier(spark, rows):
    return DomainClassifier.fit(
        create_local_dataframe(spark, rows, "text string, domain string")
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (prose(seed, 300, DOMAIN_ALPHABETS[domain]), domain)
        for domain in DOMAIN_ALPHABETS
        for seed in range(5)
    ]
    return fit_classifier(spark, [*rows, (None, "news"), ("unlabelled", None)])


@pytest.fixture(scope="module")
def docs(spark):
    """Return a corpus with a 9:1 ratio of news to code documents."""
    domains = ["code" if i % 10 == 0 else "news" for i in range(400)]
    return documents(
        spark,
        [
            (i, prose(i, 50, DOMAIN_ALPHABETS[domain]))
            for i, domain in enumerate(domains)
        ],
    )


def expected_tokens(rows, domain):
    return sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rows)


def test_expected_tokens_match_targets_and_copies_match_rates(classifier, docs):
    mixture = fit_mixture(docs, classifier, {"news": 3, "code": 1})
    assert_no_python_udfs(mixture.sample(docs))
    rows = mixture.rates().collect()
    assert expected_tokens(rows, "code") == pytest.approx(5_000, rel=1e-3)
    assert expected_tokens(rows, "news") == pytest.approx(15_000, rel=1e-3)
    assert all(abs(row.copies - row.rate) < 1 for row in rows)
    sample_counts = Counter(
        row.doc_id for row in mixture.sample(docs.repartition(5)).collect()
    )
    assert sample_counts == {row.doc_id: row.copies for row in rows if row.copies}
    assert sample_counts.total() == pytest.approx(400, abs=30)


def test_rates_are_clipped_when_target_is_infeasible(classifier, docs):
    mixture = fit_mixture(docs, classifier, {"code": 1}, max_rate=2)
    rates = {
        (row.doc_id % 10 == 0, round(row.rate, 2)) for row in mixture.rates().collect()
    }
    assert rates == {(True, 2), (False, 0)}


def test_soft_membership_rates_match_numpy_gradient_descent(spark, classifier):
    texts = [f"{prose(i, i % 4, 'ab')} {prose(i, i % 3, 'xy')}" for i in range(48)]
    docs_df = documents(spark, enumerate(texts))
    with pytest.warns(UserWarning, match="still moving after 18 steps"):
        mixture = fit_mixture(
            docs_df, classifier, {"news": 1, "code": 60}, tolerance=0, max_steps=18
        )
    rows = mixture.rates().collect()
    posteriors = np.array(
        [[row.posteriors[domain] for domain in ("news", "code")] for row in rows]
    )
    token_counts = np.array([row.n_tokens for row in rows])
    rates = np.ones(len(rows))
    assert ((posteriors > 0.2) & (posteriors < 0.8)).any()
    for _ in range(18):
        residuals = (rates * token_counts) @ posteriors - token_counts.sum() * np.array(
            [1, 60]
        ) / 61
        rates = np.clip(
            rates - posteriors @ (residuals / (token_counts @ posteriors)), 0, 4
        )
    assert [row.rate for row in rows] == pytest.approx(rates.tolist(), abs=1e-9)
    assert mixture.expected_tokens["code"] == pytest.approx(
        expected_tokens(rows, "code")
    )


def test_handles_edge_cases_and_column_name_collisions(spark, classifier):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 100_000, "xy")]),
        (None, "aab abb"),
        (3, "one"),
    ]
    docs_df = with_extra_columns(
        documents(spark, rows), "rate", "copies", "member", "posteriors"
    )
    mixture = fit_mixture(docs_df, classifier, {"news": 1, "code": 1})
    rate_rows = mixture.rates().collect()
    assert len(rate_rows) == len(rows)
    assert all(sum(row.posteriors.values()) == pytest.approx(1) for row in rate_rows)
    assert all(0 <= row.rate <= 4 for row in rate_rows)
    assert [row.posteriors for row in rate_rows if row.doc_id == 0] == [
        {"code": 0.5, "news": 0.5}
    ]
    sampled_df = mixture.sample(docs_df)
    assert sampled_df.columns == docs_df.columns
    assert {row.rate for row in sampled_df.collect()} == {"extra"}


def test_falls_back_to_uniform_rate_without_labels(spark, docs):
    with pytest.warns(UserWarning, match="No labelled text"):
        mixture = fit_mixture(
            docs, fit_classifier(spark, []), {"news": 1}, token_share=0.5
        )
    assert {row.rate for row in mixture.rates().collect()} == {0.5}


def test_empty_input_returns_no_rows(spark, classifier):
    docs_df = documents(spark, [])
    assert fit_mixture(docs_df, classifier, {"news": 1}).sample(docs_df).collect() == []


def test_job_matches_target_weights_and_classifies_held_out_documents(
    spark, medium_dir
):
    result_df = jobs.domain_mixing(spark, medium_dir)
    weighted_tokens = F.col("rate") * F.col("n_tokens")
    weights = jobs.DOMAIN_WEIGHTS
    shares = (
        F.sum(weighted_tokens * F.col(f"p_{domain}")) / F.sum("n_tokens")
        for domain in weights
    )
    assert result_df.agg(*shares).first() == pytest.approx(
        tuple(weights.values()), abs=0.01
    )
    labelled_ids = {
        doc_id for (doc_id,) in read_stored_rows(medium_dir, "labels", "doc_id")
    }
    languages = dict(read_stored_rows(medium_dir, "documents", "doc_id", "lang"))
    prose_rows = result_df.filter("n_tokens >= 20 AND p_low_quality < 0.5").collect()
    held_out_rows = (row for row in prose_rows if row.doc_id not in labelled_ids)
    true_class_probs = [row[f"p_{languages[row.doc_id]}"] for row in held_out_rows]
    assert (
        len(true_class_probs) > 400 and np.mean(np.array(true_class_probs) > 0.5) > 0.97
    )
