"""Tests for the invariants and error bounds of jobs with approximate or non-unique results."""

from collections import Counter, defaultdict

import numpy as np

from cohortspark.design import STUDY_PERIOD
from cohortspark.operators.sampling import stratified_sample
from cohortspark.operators.summaries import estimate_distinct_patients
from cohortspark.plans.analysis import chart_review_sample
from cohortspark.plans.comparison import matched_controls, matched_pair_odds
from cohortspark.plans.quality import (
    approx_lab_quantiles,
    approx_patient_counts,
    diagnosis_quarantine,
)
from tests.support import expected, sorted_rows, run_sql

EXACT_PATIENT_COUNTS_SQL = """
    SELECT left(dx, 3) AS family, year(admit_date) AS admit_year,
           count(DISTINCT site || '_' || patid)
    FROM diagnosis
    WHERE patid IS NOT NULL AND admit_date IS NOT NULL AND length(dx) >= 3 AND {condition}
    GROUP BY family, ROLLUP (admit_year)
"""
SORTED_LAB_RESULTS_SQL = """
    SELECT lab_loinc, site, list(result_num ORDER BY result_num)
    FROM lab_result_cm
    WHERE lab_loinc IS NOT NULL AND isfinite(result_num)
    GROUP BY lab_loinc, ROLLUP (site)
"""


def test_matching_maximizes_pairs_per_stratum(spark, big_or_awkward_dir, configure):
    patients = {
        row["syn_pt_id"]: row
        for row in expected(big_or_awkward_dir, "matching_strata").to_pylist()
    }
    result = sorted_rows(matched_controls(spark, big_or_awkward_dir))
    cases = sorted(
        (key, row["index_date"]) for key, row in patients.items() if row["is_case"]
    )
    assert [row[:2] for row in result] == cases

    pairs = [
        (patients[case], patients[control], control_date)
        for case, _, control, control_date in result
        if control
    ]
    assert len({control["syn_pt_id"] for _, control, _ in pairs}) == len(pairs)
    for case, control, control_date in pairs:
        assert (
            control["is_case"],
            control["stratum"],
            control["index_date"],
        ) == (False, case["stratum"], control_date)
    stratum_sizes = [
        Counter(
            row["stratum"] for row in patients.values() if row["is_case"] == is_case
        )
        for is_case in (True, False)
    ]
    assert (
        Counter(case["stratum"] for case, _, _ in pairs)
        == stratum_sizes[0] & stratum_sizes[1]
    )

    configure({"spark.sql.shuffle.partitions": "3"})
    assert sorted_rows(matched_controls(spark, big_or_awkward_dir)) == result


def test_matched_pair_odds_ratios(spark, big_or_awkward_dir):
    admit_dates = defaultdict(list)
    for row in expected(big_or_awkward_dir, "tag_category").to_pylist():
        if row["admit_date"] and row["admit_date"] <= STUDY_PERIOD.end:
            admit_dates[row["syn_pt_id"], row["ccsr_category"]].append(
                row["admit_date"]
            )

    def get_status(patient_id, index_date, category):
        offsets = [
            (admit_date - index_date).days
            for admit_date in admit_dates.get((patient_id, category), [])
        ]
        return (
            None
            if min(offsets, default=0) < -7
            else any(30 < offset <= 180 for offset in offsets)
        )

    pairs = [
        row
        for row in sorted_rows(matched_controls(spark, big_or_awkward_dir))
        if row[2]
    ]
    expected_counts = {}
    for category in {category for _, category in admit_dates}:
        pair_counts = Counter(
            (get_status(*pair[:2], category), get_status(*pair[2:], category))
            for pair in pairs
        )
        if any(
            counts := [
                pair_counts[True, True],
                pair_counts[True, False],
                pair_counts[False, True],
            ]
        ):
            expected_counts[category] = counts
    result = sorted_rows(matched_pair_odds(spark, big_or_awkward_dir))
    assert {row[0]: list(row[1:4]) for row in result} == expected_counts
    for *_, case_only, control_only, odds_ratio, ci_lower, ci_upper in result:
        if case_only and control_only:
            assert ci_lower < odds_ratio == case_only / control_only < ci_upper
        else:
            assert odds_ratio is None


def test_chart_review_sample_covers_every_stratum(spark, data_dir):
    outcomes = expected(data_dir, "patient_outcome").to_pandas()
    cohort = expected(data_dir, "covid_index_event").to_pandas().merge(outcomes)
    sample = (
        chart_review_sample(spark, data_dir).toPandas().groupby(["site", "pasc_yn"])
    )
    for stratum, members in cohort.groupby(["site", "pasc_yn"]):
        sampled = sample.get_group(stratum)
        sample_size = min(25, len(members))
        assert sorted(sampled.draw_no) == list(range(1, sample_size + 1))
        assert len(set(sampled.syn_pt_id) & set(members.syn_pt_id)) == sample_size
        assert set(sampled.stratum_size) == {len(members)}
        assert set(sampled.sampling_weight) == {len(members) / sample_size}


def test_sample_is_uniform_and_deterministic_for_a_seed(spark):
    patients_df = spark.range(20_000).selectExpr(
        "string(id) AS syn_pt_id", "string(NULL) AS site"
    )

    def draw_sample(df, seed):
        return sorted_rows(
            stratified_sample(df, ["site"], 2_000, seed), "draw_no", "syn_pt_id"
        )

    baseline = draw_sample(patients_df, 1)
    assert draw_sample(patients_df.repartition(5), 1) == baseline
    assert draw_sample(patients_df, 2) != baseline
    decile_counts = Counter(int(patient_id) // 2_000 for _, patient_id in baseline)
    assert all(150 < decile_counts[decile] < 250 for decile in range(10))


def assert_close_to_exact(estimates, exact):
    estimates, exact = sorted_rows(estimates), sorted_rows(exact)
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    exact_counts = np.array([row[2] for row in exact])
    error = np.abs([row[2] for row in estimates] - exact_counts)
    assert np.mean(error <= np.maximum(0.05 * exact_counts, 2)) >= 0.95
    assert np.all(error <= np.maximum(0.15 * exact_counts, 3))


def test_patient_counts_and_stored_sketches_are_within_tolerance(
    spark, big_or_awkward_dir, folder
):
    estimates_df = approx_patient_counts(spark, big_or_awkward_dir, folder=folder)
    assert_close_to_exact(
        estimates_df,
        run_sql(big_or_awkward_dir, EXACT_PATIENT_COUNTS_SQL.format(condition="true")),
    )
    site_filter = "site IN ('site2', 'site3', 'a', 'a_b')"
    sketches_df = spark.read.parquet(f"{folder}/patient_sketches").filter(site_filter)
    exact = run_sql(
        big_or_awkward_dir, EXACT_PATIENT_COUNTS_SQL.format(condition=site_filter)
    )
    assert_close_to_exact(estimate_distinct_patients(sketches_df), exact)


def test_lab_quantiles_are_within_rank_error_bound(spark, big_or_awkward_dir):
    result = sorted_rows(approx_lab_quantiles(spark, big_or_awkward_dir))
    groups = sorted_rows(run_sql(big_or_awkward_dir, SORTED_LAB_RESULTS_SQL))
    for (loinc, site, size, *quantiles), (*key, values) in zip(
        result, groups, strict=True
    ):
        assert [loinc, site, size] == [*key, len(values)]
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            ranks = np.flatnonzero(np.array(values) == quantile) + 1
            assert np.abs(ranks - probability * size).min() <= 0.01 * size + 1


def test_every_diagnosis_is_either_passed_or_quarantined(spark, awkward_dir, folder):
    for _ in range(2):
        diagnosis_quarantine(spark, awkward_dir, folder=folder)
    passed_df = spark.read.parquet(f"{folder}/checked_diagnosis/verdict=passed")
    num_quarantined = expected(awkward_dir, "diagnosis_quarantine").num_rows
    assert (
        passed_df.count()
        == run_sql(awkward_dir, "FROM diagnosis").num_rows - num_quarantined
    )
    assert passed_df.filter("reason IS NOT NULL").isEmpty()
