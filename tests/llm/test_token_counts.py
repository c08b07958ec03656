import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortspark.llm import jobs, transducer
from cohortspark.llm.tasks import resolve_tokenizer_path
from cohortspark.llm.token_counts import count_tokens, scan_token_counts
from cohortspark.llm.transducer import CountingTransducer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    documents,
    prose,
    read_stored_rows,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(jobs.TOKEN_COUNT_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def machine(model_path):
    return CountingTransducer.from_model(model_path)


def assert_token_counts_match(counting_transducer, tokenizer, texts, chunk_chars):
    expected = [len(tokenizer.encode(text)) for text in texts]
    assert (
        scan_token_counts(counting_transducer, texts, chunk_chars).tolist() == expected
    )


@settings(deadline=None, max_examples=150)
@given(
    texts=st.lists(st.text() | st.text(" ▁-=*.eainr\n")), chunk_chars=st.integers(1, 9)
)
def test_counts_match_for_any_text_and_chunk_size(machine, library, texts, chunk_chars):
    assert_token_counts_match(machine, library, texts, chunk_chars)


def test_counts_match_for_shuffled_vocabulary(machine, library):
    pieces = [library.id_to_piece(token_id) for token_id in range(len(library))]
    random.Random(0).shuffle(pieces)
    texts = ["".join(pieces[i : i + 50]) for i in range(0, len(pieces), 50)]
    assert_token_counts_match(
        machine, library, texts + [text.replace("▁", "") for text in texts], 64
    )


def test_counts_match_for_repeated_runs_longer_than_lookback(machine, library):
    patterns = "a", " ", "-", "=", "ab"
    texts = [
        prefix + pattern * 30_001 for prefix in ("", "x", "xyz") for pattern in patterns
    ]
    assert_token_counts_match(machine, library, texts, 250)


def test_counts_match_after_transition_cache_eviction(machine, library, monkeypatch):
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 10)
    for seed in range(3):
        assert_token_counts_match(machine, library, [prose(seed, 200)], 16)


def test_rejects_non_bpe_vocabulary():
    with pytest.raises(ValueError, match="does not form by merges"):
        CountingTransducer({"a": 9, "b": 9, "c": 9, "abc": 1})


def test_handles_edge_case_rows_and_very_long_text(spark, model_path, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 200_000)]),
        (None, "one two"),
        (3, "one"),
    ]
    docs = with_extra_columns(
        documents(spark, rows), "n_tokens", "n_bytes", "over_limit", "argument0"
    )
    result = count_tokens(docs, model_path, limit=1)
    encoded = [
        (doc_id, (text or "").encode(), library.encode(text or ""))
        for doc_id, text in rows
    ]
    assert sorted_rows(
        result.select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    ) == sorted_rows(
        (doc_id, len(raw), len(ids), len(ids) > 1) for doc_id, raw, ids in encoded
    )


def test_empty_input_returns_no_rows(spark, model_path):
    assert count_tokens(documents(spark, []), model_path).collect() == []


def test_job_matches_sentencepiece(spark, medium_dir, library):
    rows = read_stored_rows(medium_dir, "documents", "doc_id", "text")
    actual = jobs.token_counts(spark, medium_dir).select("doc_id", "n_tokens").collect()
    assert dict(actual) == {doc_id: len(library.encode(text)) for doc_id, text in rows}
