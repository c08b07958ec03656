"""Tests for the blackout period, follow-up window and outcome matrices on hand-computed cases."""

import pytest

from cohortspark import OnsetWindow, StudyDesign
from cohortspark.operators import matrices, onsets
from cohortspark.plans import outcomes
from cohortspark.plans.coding import outcome_definition
from cohortspark.plans.sensitivity import record_correction_changes
from cohortspark.plans.study import Study
from cohortspark.runtime import create_local_dataframe
from cohortspark.sources.code_lists import DefinitionHeaders, load_definition
from cohortspark.sources.files import save_table
from cohortspark.sources.tables import RECORD_ID_COLUMNS
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    DatasetBuilder,
    assert_tables_equal,
    day,
    expected,
    sorted_rows,
)

# Maps a patient's fever diagnosis offsets to the expected (onset day, matrix cell, status, interval).
BOUNDARY_CASES = {
    (31,): (31, 31, 1, "30-59"),
    (30,): (None, 30, 0, "30-59"),
    (30, 45): (45, 30, 0, "30-59"),
    (-7, 45): (45, -7, 0, None),
    (-8, 45): (None, -8, -1, None),
    (-6, 0, 29): (None, None, None, None),
    (10, 60): (60, 60, 1, "60-89"),
    (60, 10): (60, 60, 1, "60-89"),
    (149,): (149, 149, 1, "120-149"),
    (180,): (180, 180, 1, "150+"),
    (181, None): (None, None, None, None),
}


@pytest.fixture(scope="module")
def two_patients_dir(tmp_path_factory):
    builder = (
        DatasetBuilder()
        .with_lookups()
        .define("Z99", "Nobody; has.it")
        .test("1")
        .test("2")
    )
    builder.diagnose("1", 40).diagnose("1", 40, "D64.9").diagnose("2", -20).diagnose(
        "2", 90, "D64.9"
    )
    return builder.write(tmp_path_factory.mktemp("two"))


def test_outcomes_at_window_boundaries(spark, tmp_path):
    builder = DatasetBuilder().with_lookups()
    for offsets in BOUNDARY_CASES:
        builder.test(str(offsets))
        for offset in offsets:
            builder.diagnose(str(offsets), offset)
    data_dir = builder.write(tmp_path)

    def collect_by_patient(result, column):
        return dict(sorted_rows(result, "syn_pt_id", column))

    outcome = outcomes.patient_outcome(spark, data_dir).toArrow()
    results = [
        collect_by_patient(
            outcomes.incident_conditions(spark, data_dir), "days_incidence"
        ),
        collect_by_patient(
            outcomes.first_offset_matrix(spark, data_dir), "first_offset"
        ),
        collect_by_patient(
            outcomes.status_matrix(spark, data_dir).filter("ccsr_category = 'Fever'"),
            "status",
        ),
        collect_by_patient(outcome, "subphenotype_interval"),
    ]
    for offsets, expected_values in BOUNDARY_CASES.items():
        assert (
            tuple(result.get(f"s_{offsets}") for result in results) == expected_values
        )
        assert collect_by_patient(outcome, "pasc_yn")[f"s_{offsets}"] == int(
            expected_values[2] == 1
        )


def test_same_day_onset_ties_are_broken_alphabetically(spark, two_patients_dir):
    assert sorted_rows(outcomes.primary_subphenotype(spark, two_patients_dir)) == [
        ("s_1", "Anemia", 40, "30-59"),
        ("s_2", "Anemia", 90, "90-119"),
    ]


def test_onset_window_is_configurable(spark, two_patients_dir):
    design = StudyDesign(window=OnsetWindow(-30, 45, 90))
    conditions_df = outcomes.incident_conditions(spark, two_patients_dir, design=design)
    assert sorted_rows(conditions_df, "syn_pt_id", "ccsr_category") == [
        ("s_2", "Anemia")
    ]


@pytest.mark.parametrize(
    ("job", "keywords", "cells"),
    [
        (outcomes.first_offset_matrix, {}, [(40, 40, None), (90, -20, None)]),
        (outcomes.status_matrix, {}, [(1, 1, 0), (1, -1, 0)]),
        (
            outcomes.first_date_matrix,
            {},
            [(day(40), None, None), (None, day(-20), None)],
        ),
        (
            outcomes.first_date_matrix,
            {"every_category": True},
            [(day(40), day(40), None), (day(90), day(-20), None)],
        ),
    ],
)
def test_wide_matrices_are_saved(spark, two_patients_dir, folder, job, keywords, cells):
    job(spark, two_patients_dir, folder=folder, **keywords)
    matrix_df = spark.read.parquet(f"{folder}/{job.__name__}")
    assert matrix_df.columns == ["syn_pt_id", "Anemia", "Fever", "Nobody; has.it"]
    assert sorted_rows(matrix_df) == [("s_1", *cells[0]), ("s_2", *cells[1])]


def test_primary_subphenotype_from_wide_matrix(spark, medium_dir, folder):
    outcomes.first_offset_matrix(spark, medium_dir, folder=folder)
    long_df = matrices.to_long(
        spark.read.parquet(f"{folder}/first_offset_matrix"), "first_offset"
    )
    assert_tables_equal(
        onsets.primary_subphenotype(long_df),
        expected(medium_dir, "primary_subphenotype"),
    )


def test_column_names_are_unique_ignoring_case():
    names = matrices.column_names(["", "Fever", "fever", "SYN_PT_ID"])
    assert names == [" (2)", "Fever", "fever (2)", "SYN_PT_ID (2)"]


@pytest.mark.parametrize("has_offsets", [True, False])
def test_incident_conditions_requires_exactly_one_offset_source(
    spark, two_patients_dir, has_offsets
):
    study = Study(spark, two_patients_dir)
    diagnosis_df = (
        outcomes.align_to_index(spark, two_patients_dir)
        if has_offsets
        else study.history
    )
    with pytest.raises(ValueError, match="exactly one"):
        onsets.incident_conditions(
            diagnosis_df, study.definition, study.index if has_offsets else None
        )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_outcomes_from_saved_tables(spark, medium_dir, folder, file_format):
    study = Study(spark, medium_dir)
    inputs = {"index": study.index, "diagnosis": study.diagnosis_extract()}
    for name, df in {
        **inputs,
        "aligned": outcomes.align_to_index(spark, medium_dir),
    }.items():
        save_table(df, folder, name, file_format)
    outcome_df = outcomes.patient_outcome(
        spark, medium_dir, **{name: f"{folder}/{name}" for name in inputs}
    )
    assert_tables_equal(outcome_df, expected(medium_dir, "patient_outcome"))
    prealigned_df = outcomes.incident_conditions_prealigned(
        spark, medium_dir, aligned=f"{folder}/aligned"
    )
    assert_tables_equal(
        prealigned_df, expected(medium_dir, "incident_conditions_prealigned")
    )


def test_loads_definition_from_spreadsheet_export(spark, two_patients_dir, tmp_path):
    csv_path = tmp_path / "definition.csv"
    lines = [
        "ICD-10-CM Code_clean,pasc,PASC Name Simple,selected stringent,system",
        'D64.9,"Anemia, any",anemia,1.0,blood',
        "R50.9,Fever,fever,,general",
    ]
    csv_path.write_text("\r\n".join(lines), encoding="utf-8-sig")
    conditions_df = outcomes.incident_conditions(
        spark,
        two_patients_dir,
        definition=str(csv_path),
        category="system",
        patient="person",
    )
    assert sorted_rows(conditions_df, "person", "system", "days_incidence") == [
        ("s_1", "blood", 40),
        ("s_2", "blood", 90),
    ]


def test_definition_with_custom_headers_and_no_stringent_flag(spark, two_patients_dir):
    raw_df = create_local_dataframe(
        spark, [("R05", "Cough", "cough")], "`i.c.d.` string, kind string, short string"
    )
    headers = DefinitionHeaders("i.c.d.", "kind", "short")
    definition_df = outcome_definition(
        spark,
        two_patients_dir,
        definition=raw_df,
        headers=headers,
        stringent_only=False,
    )
    assert sorted_rows(definition_df) == [("R05", "Cough", "cough", None, None)]
    with pytest.raises(ValueError, match="selected_stringent"):
        load_definition(raw_df, headers)
    with pytest.raises(ValueError, match="short"):
        load_definition(raw_df.drop("short"), headers, stringent_only=False)


def test_correction_changes_match_diff_against_latest_versions(spark, tmp_path):
    builder = generate_edge_case_tables().with_lookups().test("redated")
    for offset in (-50, 50):
        builder.diagnose("redated", offset, diagnosisid=1)
    original_rows = {table: list(versions) for table, versions in builder.rows.items()}
    all_versions_dir = builder.write(tmp_path / "delivered")
    builder.rows = original_rows
    for table, id_column in RECORD_ID_COLUMNS.items():
        oldest_first = sorted(builder.rows[table], key=lambda row: row["loaded_at"])
        builder.rows[table] = list(
            {(row["site"], row[id_column]): row for row in oldest_first}.values()
        )
    old, new = (
        {
            row[:2]: row[2:4]
            for row in sorted_rows(expected(data_dir, "incident_conditions"))
        }
        for data_dir in (all_versions_dir, builder.write(tmp_path / "latest"))
    )
    missing = (None, None)
    pairs = {key: (old.get(key, missing), new.get(key, missing)) for key in old | new}
    changes = sorted_rows(record_correction_changes(spark, all_versions_dir))
    assert {row[2] for row in changes} == {"insert", "update", "delete"}
    assert {row[:2]: (row[3:5], row[5:]) for row in changes} == {
        key: pair for key, pair in pairs.items() if pair[0] != pair[1]
    }


def test_loaded_definition_round_trips_through_csv(spark, small_dir, folder):
    raw_df = spark.read.parquet(f"{small_dir}/pasc_definition.parquet")
    definitions = {
        "flagged": load_definition(raw_df, stringent_only=False),
        "filtered": outcome_definition(spark, small_dir),
    }
    for name, definition_df in definitions.items():
        save_table(definition_df, folder, name, "csv")
        reloaded_df = outcome_definition(
            spark, small_dir, definition=f"{folder}/{name}"
        )
        assert_tables_equal(reloaded_df, expected(small_dir, "outcome_definition"))
