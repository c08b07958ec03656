"""Tests on small datasets with hand-computed results, covering both sides of each boundary."""

from datetime import date, datetime, timezone
from math import exp, sqrt

import pytest

from cohortspark.plans import (
    analysis,
    comparison,
    course,
    estimation,
    incidence,
    outcomes,
    quality,
)
from tests.support import DatasetBuilder, day, sorted_rows


@pytest.fixture
def delivery():
    return DatasetBuilder().with_lookups()


@pytest.fixture
def run(spark, delivery, tmp_path):
    return lambda job, *columns: sorted_rows(
        job(spark, delivery.write(tmp_path)), *columns
    )


def visit(delivery, patid, admit_day, discharge_day=None, enc_type="IP", **values):
    dates = {"admit_date": day(admit_day), "discharge_date": day(discharge_day)}
    return delivery.add("encounter", patid=patid, enc_type=enc_type, **dates, **values)


def enrol_patient(delivery, patid):
    demographics = {
        "birth_date": date(1980, 1, 1),
        "sex": "F",
        "race": "05",
        "hispanic": "N",
    }
    return delivery.test(patid).add("demographic", patid=patid, **demographics)


def test_hospital_stays_merge_when_overlapping_but_not_when_adjacent(delivery, run):
    for admit_day, discharge_day in ((0, 9), (2, 3), (9, 12), (13, None), (20, 15)):
        visit(delivery, "1", admit_day, discharge_day)
    visit(delivery, "1", 12, 13, enc_type="AV")
    visit(delivery, "1", None, 30).test("1", 2)
    for discharge_day in (1, 2):
        visit(delivery, "2", 0, discharge_day, enc_type="EI", encounterid=77)
    assert run(course.hospital_stays) == [
        ("s_1", day(0), day(12), 3, -2, 1),
        ("s_1", day(13), day(13), 1, 11, 7),
        ("s_1", day(20), day(20), 1, 18, None),
        ("s_2", day(0), day(2), 1, None, None),
    ]


def test_infection_episode_spans_90_days_from_its_start(delivery, run):
    for offset in (0, 0, 60, 90, 91, 181, None):
        delivery.test("1", offset)
    delivery.diagnose("1", 182, "U07.1").test("1", 400, "NEGATIVE")
    assert run(course.infection_episodes) == [
        ("s_1", 1, day(0), day(90), 3),
        ("s_1", 2, day(91), day(181), 2),
        ("s_1", 3, day(182), day(182), 1),
    ]


def test_followup_ends_at_earliest_event_with_ties_broken_by_priority(delivery, run):
    deaths = {
        "a": [40],
        "b": [39, 90],
        "c": [-1, None],
        "d": [180],
        "e": [0],
        "f": [181],
    }
    for patid, death_offsets in deaths.items():
        delivery.test(patid)
        for offset in death_offsets:
            delivery.add("death", patid=patid, death_date=day(offset))
    delivery.diagnose("a", 40).diagnose("b", 40).test(
        "g", result_date=date(2022, 7, 20)
    )
    assert run(course.followup_time, "syn_pt_id", "followup_days", "end_reason") == [
        ("s_a", 40, "pasc"),
        ("s_b", 39, "death"),
        ("s_c", 180, "censored"),
        ("s_d", 180, "death"),
        ("s_e", 0, "death"),
        ("s_f", 180, "censored"),
        ("s_g", 10, "censored"),
    ]


def test_death_is_a_competing_risk_but_censoring_is_not(delivery, run):
    delivery.test("a").add("death", patid="a", death_date=day(10))
    delivery.test("b", result_date=date(2022, 7, 10)).test("c").diagnose("c", 40).test(
        "d"
    )
    assert run(course.cumulative_incidence_curve) == [
        ("0", 10, 4, 0, 1, 0, 0.75, 0.0),
        ("0", 20, 3, 0, 0, 1, 0.75, 0.0),
        ("0", 40, 2, 1, 0, 0, 0.375, 0.375),
        ("0", 180, 1, 0, 0, 1, 0.375, 0.375),
    ]


def test_lab_values_are_paired_before_and_after_blackout_period(delivery, run):
    results_by_code = {
        "a": [
            (-20, 1),
            (-8, 2),
            (-8, 3),
            (-7, 9),
            (30, 9),
            (31, 5),
            (31, float("nan")),
            (32, 9),
        ],
        "b": [(-8, 1), (179, float("inf")), (180, 0)],
        "c": [(-8, 1), (181, 2)],
        "d": [(-7, 1), (31, 2)],
    }
    for code, results in results_by_code.items():
        for offset, value in results:
            delivery.test("1", offset, None, lab_loinc=code, result_num=value)
    delivery.test("1")
    assert run(course.lab_change_after_index) == [
        ("s_1", "a", day(-8), 3, day(31), 5, 2),
        ("s_1", "b", day(-8), 1, day(180), 0, -1),
    ]


def test_exposure_window_bounds_are_inclusive(delivery, run):
    offsets = {
        "a": (-2, -1, -13),
        "b": (-1, 0, -14),
        "c": (16, 5, -400),
        "d": (17, 6, None),
    }
    for patid, (admit_day, rx_day, vx_day) in offsets.items():
        visit(enrol_patient(delivery, patid), patid, admit_day).prescribe(patid, rx_day)
        delivery.add(
            "immunization", patid=patid, vx_code="COV1", vx_admin_date=day(vx_day)
        )
    visit(delivery, "a", 0, enc_type="ED")
    delivery.add("immunization", patid="a", vx_code="cov1", vx_admin_date=day(-99))
    assert run(
        analysis.study_covariates, "syn_pt_id", "hospitalized", "treated", "vaccinated"
    ) == [
        ("s_a", False, False, False),
        ("s_b", True, True, True),
        ("s_c", True, True, True),
        ("s_d", False, False, False),
    ]


def test_pooled_odds_ratio_weights_each_stratum(delivery, run):
    cells = [(True, True), (True, False), (False, True), (False, False)]
    for birth_year, counts in ((1940, (2, 1, 1, 1)), (1990, (1, 1, 1, 3))):
        patients = [cell for cell, count in zip(cells, counts) for _ in range(count)]
        for i, (is_admitted, has_onset) in enumerate(patients):
            patid = f"{birth_year}-{i}"
            delivery.test(patid).add(
                "demographic", patid=patid, birth_date=date(birth_year, 1, 1)
            )
            visit(delivery, patid, 0 if is_admitted else 99).diagnose(
                patid, 50 if has_onset else 5
            )
    hospitalized, treated, _ = run(estimation.stratified_odds_ratios)
    pooled_odds_ratio = (2 / 5 + 3 / 6) / (1 / 5 + 1 / 6)
    assert hospitalized == (
        "hospitalized",
        3,
        2,
        2,
        4,
        3.0,
        pytest.approx(pooled_odds_ratio),
    )
    assert treated == ("treated", 0, 0, 5, 6, None, None)


def test_excess_incidence_counts_only_at_risk_patients(delivery, run):
    arms = {
        "POSITIVE": [[31], [-7, 180], [-8, 50], [30]],
        "NEGATIVE": [[50], [181], [], []],
    }
    for result, histories in arms.items():
        for i, offsets in enumerate(histories):
            delivery.test(f"{result}{i}", result=result)
            for offset in offsets:
                delivery.diagnose(f"{result}{i}", offset)
    anemia, fever = run(comparison.excess_incidence)
    risk_ratio = 8 / 3
    ci_factor = exp(1.96 * sqrt(1 / 2 - 1 / 3 + 1 - 1 / 4))
    assert anemia == ("Anemia", 4, 0, 4, 0, None, None, None)
    assert fever[1:] == pytest.approx(
        (3, 2, 4, 1, risk_ratio, risk_ratio / ci_factor, risk_ratio * ci_factor)
    )


def test_comparator_cohort_excludes_infections_within_180_days_of_covid(delivery, run):
    for code, name in (("J06", "Cold"), ("J11", "Flu")):
        delivery.add(
            "ari_mapping", vocabulary_id="ICD10CM", concept_code=code, concept_name=name
        )
    for patid, positive_day in (("a", 180), ("b", 181), ("c", -300), ("d", None)):
        delivery.test(patid, positive_day).diagnose(patid, 0, "J11").diagnose(
            patid, 1, "J11"
        )
    delivery.diagnose("d", 0, "J06").diagnose("d", -366, "J06")
    assert run(comparison.ari_comparator_cohort) == [
        ("s_b", day(0), "J11", "Flu", 1),
        ("s_d", day(0), "J06", "Cold", 2),
    ]


def test_quality_checks_compare_dates_strictly(delivery, run):
    def utc_timestamp(month, day_of_month, hour):
        return datetime(2021, month, day_of_month, hour, tzinfo=timezone.utc)

    delivery.add("demographic", patid="1", birth_date=day(0), race="05", hispanic="N")
    delivery.add("demographic", patid="1", birth_date=day(5), race="??", hispanic="N")
    for offset in (3, 10):
        delivery.add("death", patid="1", death_date=day(offset))
    for discharge_day in (0, -1, None):
        visit(delivery, "1", 0, discharge_day, encounterid=7)
    for offset in (-1, 10, 11, None):
        delivery.diagnose("1", offset, encounterid=7, loaded_at=utc_timestamp(3, 20, 0))
    delivery.diagnose("1", 0, encounterid=8, loaded_at=utc_timestamp(3, 31, 23))
    delivery.diagnose(None, 0, encounterid=None, loaded_at=utc_timestamp(4, 1, 0))
    for date_str in ("2021-02-28", "2021-02-29", " 2021-02-28", None):
        delivery.prescribe("1", 0, rx_start_date=date_str)
    assert run(
        quality.site_data_quality, "check_name", "rows_checked", "rows_failed"
    ) == [
        ("discharge_before_admit", 3, 1),
        ("dx_after_death", 6, 1),
        ("dx_before_birth", 6, 1),
        ("dx_late", 6, 1),
        ("dx_no_encounter", 6, 2),
        ("dx_no_patient", 6, 1),
        ("race_ethnicity_issue", 2, 1),
        ("rx_bad_date", 4, 2),
    ]


def test_cooccurrence_counts_same_day_onsets_as_ties(delivery, run):
    onsets = [(40, 50), (60, 50), (70, 50), (50, 50)]
    onsets += [(50, None), (None, 50), (None, 50), (None, None)]
    for i, (anemia_day, fever_day) in enumerate(onsets):
        patid = str(i)
        delivery.test(patid).diagnose(patid, anemia_day, "D64.9").diagnose(
            patid, fever_day
        )
    assert run(incidence.condition_cooccurrence) == [
        (
            "Anemia",
            "Fever",
            4,
            1,
            2,
            pytest.approx(4 / 7),
            pytest.approx(4 * 8 / (5 * 6)),
        )
    ]


def test_preexisting_code_excludes_other_codes_in_same_coarse_category(
    spark, delivery, tmp_path
):
    delivery.define("R50.1", "Fever with chills").test("1")
    data_dir = delivery.diagnose("1", -20, "R50.1").diagnose("1", 50).write(tmp_path)
    coarse_kwargs = {"category": "pasc_name_simple"}
    status_df = outcomes.status_matrix(spark, data_dir, **coarse_kwargs)
    assert sorted_rows(status_df, "pasc_name_simple", "status") == [
        ("ane", 0),
        ("fev", -1),
    ]
    assert sorted_rows(outcomes.patient_outcome(spark, data_dir), "pasc_yn") == [(1,)]
    assert sorted_rows(
        outcomes.patient_outcome(spark, data_dir, **coarse_kwargs), "pasc_yn"
    ) == [(0,)]
