"""Tests for indications, case definitions and index events, using hand-computed examples."""

from dataclasses import replace
from datetime import date

import pytest

from cohortspark import Criterion, OnsetWindow, Period, StudyDesign
from cohortspark.design import (
    ANY_DX,
    CASE_DEFINITION,
    DEFAULT_DESIGN,
    PAXLOVID_RX,
    STUDY_PERIOD,
)
from cohortspark.operators import cohorts, indications
from cohortspark.plans.cohorts import (
    cohort_definition,
    covid_index_event,
    first_indication,
)
from cohortspark.plans.indications import (
    build_indications,
    extended_indications,
    indication_table,
)
from cohortspark.plans.study import Study
from cohortspark.sources.files import save_table
from tests.support import (
    DatasetBuilder,
    assert_tables_equal,
    day,
    expected,
    sorted_rows,
)


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    builder = DatasetBuilder().with_lookups()

    def add_covid_diagnosis(patid, offset, enc_type):
        builder.diagnose(patid, offset, "U07.1", enc_type=enc_type)

    for patid, offset, enc_type in [
        ("same_day", 0, "AV"),
        ("same_day", 0, "ED"),
        ("two_days", 0, "AV"),
        ("two_days", 9, "ED"),
        ("one_too_early", -400, "AV"),
        ("one_too_early", 0, "AV"),
        ("visit_then_test", 0, None),
        *(("three_days", offset, "TH") for offset in (0, 1, 2)),
    ]:
        add_covid_diagnosis(patid, offset, enc_type)
    builder.test("visit_then_test", 5).prescribe("drug_only", 0)
    builder.test("late_positive", 0, "NOT DETECTED").prescribe("late_positive", 1).test(
        "late_positive", 2
    )
    builder.test("first_day", result_date=date(2020, 3, 1)).test(
        "last_day", result_date=date(2022, 7, 30)
    )
    builder.test("too_late", result_date=date(2022, 7, 31)).test("undated", None).test(
        None
    )
    return builder.write(tmp_path_factory.mktemp("cases"))


def test_returns_qualifying_patients_with_index_dates(spark, cases_dir):
    assert dict(
        sorted_rows(covid_index_event(spark, cases_dir), "syn_pt_id", "index_date")
    ) == {
        "s_two_days": day(0),
        "s_three_days": day(0),
        "s_visit_then_test": day(0),
        "s_late_positive": day(2),
        "s_first_day": date(2020, 3, 1),
        "s_last_day": date(2022, 7, 30),
    }


def test_supports_custom_criteria_combinations(spark, cases_dir):
    design = StudyDesign(criteria=(replace(ANY_DX, min_days=3), PAXLOVID_RX))
    assert sorted_rows(cohort_definition(spark, cases_dir, design=design)) == [
        ("s_drug_only", False, True),
        ("s_late_positive", False, True),
        ("s_three_days", True, False),
    ]
    index_df = covid_index_event(spark, cases_dir, design=design)
    assert sorted_rows(index_df, "syn_pt_id") == [
        ("s_late_positive",),
        ("s_three_days",),
    ]


def test_period_filter_applies_before_criteria(spark, cases_dir):
    design = StudyDesign(period=Period(day(1), day(4)))
    index_df = covid_index_event(spark, cases_dir, design=design)
    assert sorted_rows(index_df, "syn_pt_id", "index_date") == [
        ("s_late_positive", day(2)),
        ("s_three_days", day(1)),
    ]


def test_first_indication_accepts_custom_period_and_column_names(spark, cases_dir):
    result = first_indication(
        spark, cases_dir, period=Period(day(5), day(9)), day="on", patient="who"
    )
    assert sorted_rows(result, "who", "on") == [
        ("s_two_days", day(9)),
        ("s_visit_then_test", day(5)),
    ]


def test_single_aggregation_matches_three_step_pipeline(spark, awkward_dir):
    indications_df = Study(spark, awkward_dir).indications_in_period()
    candidates_df = cohorts.index_candidates(
        indications_df, cohorts.select_cohort(indications_df, *CASE_DEFINITION)
    )
    assert_tables_equal(
        cohorts.get_first_event(candidates_df),
        cohorts.index_events(indications_df, STUDY_PERIOD),
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_index_events_from_saved_indications(spark, awkward_dir, folder, file_format):
    save_table(Study(spark, awkward_dir).indications(), folder, "signs", file_format)
    index_df = covid_index_event(spark, "no raw tables", indications=f"{folder}/signs")
    assert_tables_equal(
        index_df.drop("site"), expected(awkward_dir, "covid_index_event").drop(["site"])
    )


def test_index_events_from_stored_indication_table(spark, awkward_dir, folder):
    indication_table(spark, awkward_dir, folder=folder)
    index_df = covid_index_event(
        spark, "no raw tables", indications=f"{folder}/indications"
    )
    assert_tables_equal(index_df, expected(awkward_dir, "covid_index_event"))


def test_indication_table_overwrites_only_listed_sites(spark, tmp_path, folder):
    builder = DatasetBuilder().with_lookups().test("1", site="a").test("1", site="b")
    data_dir = builder.write(tmp_path)

    def refresh_table(**kwargs):
        return sorted_rows(
            indication_table(spark, data_dir, folder=folder, **kwargs), "syn_pt_id"
        )

    site_a_design = StudyDesign(sites=("a",))
    assert refresh_table(design=site_a_design) == [("a_1",)]
    builder.test("2", site="a").write(tmp_path)
    assert refresh_table(resume=True) == [("a_1",), ("b_1",)]
    builder.test("2", site="b").write(tmp_path)
    assert refresh_table(design=site_a_design) == [("a_1",), ("a_2",), ("b_1",)]


def test_extended_indications_use_custom_code_sets(spark, tmp_path):
    builder = (
        DatasetBuilder()
        .diagnose("1", 0, "J10.1", enc_type="IP")
        .diagnose("2", 0, "U07.1")
    )
    code_sets = {"covid_dx": ("U07.1",), "flu": ("J10.1",), "virus": ("J10.1", "U07.1")}
    design = replace(DEFAULT_DESIGN, diagnosis_code_sets=code_sets)
    result = extended_indications(spark, builder.write(tmp_path), design=design)
    assert sorted_rows(result, "syn_pt_id", "index_type") == [
        ("s_1", "flu"),
        ("s_1", "virus"),
        ("s_2", "covid_dx"),
        ("s_2", "virus"),
    ]


def test_builds_only_paxlovid_indications(spark, awkward_dir):
    result = build_indications(spark, awkward_dir, kinds=["paxlovid"])
    assert_tables_equal(result, expected(awkward_dir, "rx_indications"))


@pytest.mark.parametrize(
    ("kinds", "message"),
    [(["x-ray"], "Choose"), ([], "Choose"), (["lab"], "No input table")],
)
def test_build_indications_rejects_invalid_arguments(kinds, message):
    with pytest.raises(ValueError, match=message):
        indications.build_indications(kinds)


@pytest.mark.parametrize(
    "build",
    [
        lambda: Period(day(1), day(0)),
        lambda: OnsetWindow(blackout_end=200),
        lambda: Criterion("never", "lab", min_days=0),
        lambda: StudyDesign(criteria=()),
        lambda: StudyDesign(criteria=(Criterion("flu", "flu"),)),
    ],
)
def test_rejects_invalid_design_settings(build):
    with pytest.raises(ValueError):
        build()
