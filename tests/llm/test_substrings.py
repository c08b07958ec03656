import random
import re

import pytest

from cohortspark.llm import jobs
from cohortspark.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    documents,
    get_physical_plan,
    prose,
    run_sql_on_documents,
    with_extra_columns,
    split_words,
)
from tests.support import count_operator_output_rows


def reference_deduplicate_substrings(rows, window):
    def sliding_windows(text):
        words = split_words(text)
        return [
            (i, tuple(words[i : i + window])) for i in range(len(words) - window + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, passage in sliding_windows(text):
            first_doc_ids.setdefault(passage, doc_id)
    for doc_id, text in rows:
        candidates = [] if doc_id is None else sliding_windows(text)
        starts = [
            start for start, passage in candidates if first_doc_ids[passage] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        words = split_words(text)
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, deduplicated_text, len(words), len(removed_positions)


def assert_matches_reference(spark, rows, window, **kwargs):
    result = remove_repeated_passages(documents(spark, rows), window, **kwargs)
    actual = result.select("doc_id", "text", "n_words", "n_removed").collect()
    assert sorted_rows(actual) == sorted_rows(
        reference_deduplicate_substrings(rows, window)
    )


def test_keeps_passage_only_in_earliest_document(spark):
    fifty_words = prose(1, 50)
    forty_nine_words = prose(2, 49)
    rows = [
        (9, f"intro {fifty_words.replace(' ', chr(10) * 2)} outro"),
        (-3, f"{fifty_words} own {forty_nine_words}"),
        (5, f"x {forty_nine_words} y"),
        (7, f"{prose(3, 60)} {prose(3, 60)}"),
        (8, fifty_words.upper()),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert {doc_id: row.n_removed for doc_id, row in result.items()} == {
        9: 50,
        -3: 0,
        5: 0,
        7: 0,
        8: 0,
    }
    assert (result[9].text, result[9].removed_spans) == ("intro outro", [(1, 51)])


@pytest.mark.parametrize("window", [1, 7])
def test_overlapping_windows_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(40))))
        for doc_id in range(60)
    ]
    assert_matches_reference(spark, rows, window)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 25])
def test_handles_edge_case_rows_duplicates_and_very_long_text(
    spark, max_broadcast_bytes
):
    long_text = prose(4, 60_000)
    shared_text = prose(5, 70)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, f"{long_text[200_000:]} {long_text[:5_000]}"),
        (None, shared_text),
        (30, shared_text),
        (30, shared_text),
        (31, f"same id {shared_text}"),
        (31, f"other text {prose(6, 80)}"),
        (32, "again " * 500),
        (33, "again " * 60),
        *(
            (doc_id, f"{prose(doc_id, 5)} {shared_text}")
            for doc_id in range(300, 40, -1)
        ),
    ]
    assert_matches_reference(spark, rows, 50, max_broadcast_bytes=max_broadcast_bytes)


def test_windows_of_duplicate_rows_are_shuffled_once_per_task(spark):
    text = prose(7, 150)
    result = remove_repeated_passages(documents(spark, [(1, text)] * 300 + [(2, text)]))
    assert sorted(row.n_removed for row in result.collect()) == [0] * 300 + [150]
    assert count_operator_output_rows(result, "Exchange") < 10 * 300


def test_extra_columns_are_preserved_or_overwritten(spark):
    docs = documents(spark, [(1, "a b c"), (2, "a b d")])
    extra_columns = ("starts", "row_key", "text_hash", "argument0", "digest")
    result = remove_repeated_passages(
        with_extra_columns(docs, "N_WORDS", *extra_columns), 2
    )
    row = result.filter("doc_id = 2").first()
    assert (row.text, row.n_words) == ("d", 3)
    assert {row[name] for name in (*extra_columns, "a.b c")} == {"extra"}


def test_texts_are_shuffled_once_when_sketch_is_not_broadcast(
    spark, small_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = jobs.read_table(spark, small_dir, "documents").select("doc_id", "text")
    result = remove_repeated_passages(docs, max_broadcast_bytes=0)
    assert len(result.collect()) == docs.count()
    assert re.search(r"ReusedExchange \[doc_id#\d+L, text#", get_physical_plan(result))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_sql_on_documents(
        medium_dir, jobs.get_reference_sql("substring_dedup")
    )
    assert any(row[2] for row in expected)
    assert sorted_rows(
        jobs.substring_dedup(spark, medium_dir).collect()
    ) == sorted_rows(expected)
