from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from cohortspark.llm import jobs
from cohortspark.llm.domains import DomainClassifier
from cohortspark.runtime import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, sorted_rows, prose, with_extra_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def test_applies_each_stage_and_resumes_interrupted_run(spark, medium_dir, folder):
    chunks = corpus_pipeline.run(spark, medium_dir, folder=folder).collect()
    paths = [
        f"{medium_dir}/documents.parquet",
        *(f"{folder}/{name}/attempt-1" for name in STAGES),
    ]
    raw, filtered, line_deduped, doc_deduped, mixed = (
        {row.doc_id: row for row in spark.read.parquet(path).collect()}
        for path in paths[:-1]
    )
    assert (
        raw.items() > filtered.items()
        and filtered.keys() == line_deduped.keys()
        and filtered != line_deduped
    )
    assert line_deduped.items() > doc_deduped.items() > mixed.items()
    assert all(row.n_chars == len(row.text) for row in line_deduped.values())
    assert len({row.text for row in doc_deduped.values()}) == len(doc_deduped)
    assert {chunk.doc_id for chunk in chunks} == mixed.keys()

    def compute_english_share(docs_by_id):
        word_counts = [
            (row.lang == "en", len(row.text.split())) for row in docs_by_id.values()
        ]
        return sum(count for is_english, count in word_counts if is_english) / sum(
            n for _, n in word_counts
        )

    assert compute_english_share(mixed) == pytest.approx(0.5, abs=0.06)
    assert compute_english_share(mixed) < compute_english_share(doc_deduped) - 0.05

    Path(paths[-1], "_SUCCESS").unlink()
    assert sorted_rows(
        corpus_pipeline.run(spark, medium_dir, folder=folder).collect()
    ) == sorted_rows(chunks)
    assert [len(list(Path(folder, name).iterdir())) for name in STAGES] == [
        1,
        1,
        1,
        1,
        2,
    ]


@pytest.mark.parametrize(
    ("supply", "wanted", "margin"),
    [
        ((500, 190, 190, 120), (500, 190, 190, 120), 0.005),
        ((1_000, 190, 190, 120), (500, 190, 190, 120), 0.08),
        ((500, 190, 190, 0), (500, 190, 190, 0), 0.005),
    ],
)
def test_mixing_downsamples_only_overrepresented_domains(
    spark, monkeypatch, supply, wanted, margin
):
    alphabets = {"en": "ab", "de": "cd", "fr": "ef", "es": "gh"}
    training_rows = [
        (prose(seed, 300, alphabets[lang]), lang)
        for lang in alphabets
        for seed in range(5)
    ]
    classifier = DomainClassifier.fit(
        create_local_dataframe(spark, training_rows, "text string, domain string")
    )
    monkeypatch.setattr(jobs, "domain_classifier", lambda *_: classifier)
    langs = [lang for lang, count in zip(alphabets, supply) for _ in range(count)]
    rows = [
        (doc_id, prose(doc_id, 100, alphabets[lang]), lang, None, None)
        for doc_id, lang in enumerate(langs)
    ]
    mixed_df = corpus_pipeline.mix_domains(
        spark, create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA), "unused"
    )
    lang_counts = Counter(row.lang for row in mixed_df.collect())
    assert tuple(lang_counts[lang] for lang in alphabets) == pytest.approx(
        wanted, rel=margin
    )


def test_refuses_to_resume_when_input_changes(spark, tmp_path, folder, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, data_dir: docs)]
    )
    input_df = with_extra_columns(
        spark.range(1, numPartitions=1).toDF("doc_id"), "_metadata"
    )
    for table in corpus_pipeline.INPUT_TABLES:
        input_df.write.parquet(f"{tmp_path}/{table}.parquet")
    for _ in range(2):
        assert corpus_pipeline.run(spark, str(tmp_path), folder=folder).count() == 1
    input_df.write.parquet(f"{tmp_path}/documents.parquet", mode="append")
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(spark, str(tmp_path), folder=folder)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, small_dir, name):
    valid_text = " the ".join(prose(seed, 9) for seed in range(3_000))
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (doc_id, valid_text, "en", "web", len(valid_text))
        for doc_id in (None, 20, 20, 21)
    ]
    docs_df = create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    extra_columns_df = with_extra_columns(
        docs_df, "kept", "n_lines", "component_id", "copies", "rate", "group"
    )
    result_df = STAGES[name](spark, extra_columns_df, small_dir)
    output_ids = {row.doc_id for row in result_df.collect()}
    input_ids = {row[0] for row in rows}
    expected_ids = {
        "quality_rules": {None, 20, 21},
        "simhash_dedup": input_ids - {1, 2, 21},
    }
    assert (
        output_ids <= input_ids
        if name == "domain_mixing"
        else output_ids == expected_ids.get(name, input_ids)
    )
    assert name == "sequence_packing" or result_df.dtypes == docs_df.dtypes
    assert STAGES[name](spark, docs_df.limit(0), small_dir).collect() == []
