import string
from collections import defaultdict

import pytest

from cohortspark.llm import jobs
from cohortspark.llm.lines import drop_shared_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    documents,
    prose,
    run_sql_on_documents,
    with_extra_columns,
)

BOILERPLATE_LINE = "All rights are reserved."
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_deduplicate_lines(rows, select_doc_id):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWERCASE_TABLE)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: select_doc_id(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, canonical_doc_ids.get(normalize(line), doc_id))
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_keeps_duplicate_line_only_in_largest_doc_id(spark):
    texts = (
        f"a\n{BOILERPLATE_LINE}\n\n{BOILERPLATE_LINE}",
        f"\t{BOILERPLATE_LINE.upper()} \r",
        f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}",
    )
    rows = enumerate(texts, start=1)
    assert sorted_rows(drop_shared_lines(documents(spark, rows)).collect()) == [
        (1, "a\n", 4, 2),
        (2, "", 1, 1),
        (3, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}", 2, 0),
    ]


@pytest.mark.parametrize(
    ("keep", "max_broadcast_bytes"), [("largest", 1 << 25), ("smallest", 0)]
)
def test_matches_reference_on_edge_cases_and_long_text(
    spark, keep, max_broadcast_bytes
):
    two_doc_line = "found in two documents only"
    long_text = "\n".join(prose(n, 5) for n in range(20_000))
    boundary_text = "\n".join(["é" * 19, "é" * 20, "x" * 19, "😀" * 19, " " + "y" * 19])
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((doc_id, boundary_text) for doc_id in (10, 11, 12)),
        (13, "É" * 20),
        (14, f"{two_doc_line}\n{two_doc_line}\n{two_doc_line}"),
        (15, two_doc_line),
        (15, two_doc_line),
        (None, f"{two_doc_line}\n{BOILERPLATE_LINE}"),
        (16, f"same id\n{BOILERPLATE_LINE}"),
        (16, "other text\nits second line is its own"),
        *((doc_id, long_text) for doc_id in (17, 18, 19)),
        *(
            (doc_id, f"{prose(-doc_id, 9)}\n{BOILERPLATE_LINE}")
            for doc_id in range(100, 400)
        ),
    ]
    docs_df = documents(spark, rows)
    result_df = drop_shared_lines(
        docs_df, keep=keep, max_broadcast_bytes=max_broadcast_bytes
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(
        reference_deduplicate_lines(rows, max if keep == "largest" else min)
    )


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    docs_df = documents(spark, [(doc_id, BOILERPLATE_LINE) for doc_id in range(3)])
    extra_columns = ("numbers", "key", "fields", "row_key", "keeper")
    row = (
        drop_shared_lines(with_extra_columns(docs_df, "n_lines", *extra_columns))
        .sort("doc_id")
        .first()
    )
    assert (row.text, row.n_lines, row.n_dropped) == ("", 1, 1)
    assert {row[name] for name in (*extra_columns, "a.b c")} == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert drop_shared_lines(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_sql_on_documents(medium_dir, jobs.get_reference_sql("line_dedup"))
    assert any(row[2] for row in expected)
    assert sorted_rows(jobs.line_dedup(spark, medium_dir).collect()) == sorted_rows(
        expected
    )
