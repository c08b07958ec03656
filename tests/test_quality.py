"""Tests that diagnoses join to patient dates in one shuffle, even with skewed or malformed data."""

import pytest

from cohortspark.operators import quality
from cohortspark.plans.quality import site_data_quality
from tests.support import (
    LOADED_AT,
    DatasetBuilder,
    day,
    get_physical_plan,
    count_operator_output_rows,
    sorted_rows,
)

NUM_PATIENTS = 1_000


@pytest.fixture
def check_dates(spark, configure):
    """Return a function that runs the date checks on generated diagnoses.

    Every patient is born on epoch day 10 and dies on epoch day 79.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    patients_df = spark.range(NUM_PATIENTS).selectExpr(
        "'s' AS site",
        "string(id) AS patid",
        "date_from_unix_date(10) AS birth_date",
        "date_from_unix_date(79) AS death_date",
    )

    def run_checks(num_rows, patid_expr, admit_day_expr):
        diagnosis_df = spark.range(num_rows, numPartitions=4).selectExpr(
            "'s' AS site",
            f"string({patid_expr}) AS patid",
            f"date_from_unix_date(int({admit_day_expr})) AS admit_date",
            "timestamp_seconds(100 * 86400) AS loaded_at",
        )
        return quality.check_diagnosis_dates(diagnosis_df, patients_df, patients_df)

    return run_checks


def failures(results_df):
    return {row["check_name"]: row["rows_failed"] for row in results_df.collect()}


def test_diagnoses_are_shuffled_once_and_never_sorted(check_dates):
    results_df = check_dates(100_000, f"id % {NUM_PATIENTS}", f"id div {NUM_PATIENTS}")
    assert failures(results_df) == {
        "dx_no_patient": 0,
        "dx_before_birth": 10_000,
        "dx_after_death": 20_000,
        "dx_late": 70_000,
    }
    assert count_operator_output_rows(results_df, "Exchange") < 105_000
    assert "Sort" not in get_physical_plan(
        results_df
    ) and "Broadcast" not in get_physical_plan(results_df)


def test_skewed_and_null_patient_ids_are_aggregated_before_join(check_dates):
    results_df = check_dates(
        100_000, "if(id < 60000, 0, if(id < 99000, NULL, id))", "id % 100"
    )
    assert failures(results_df) == {
        "dx_no_patient": 40_000,
        "dx_before_birth": 6_000,
        "dx_after_death": 12_000,
        "dx_late": 70_000,
    }
    assert count_operator_output_rows(results_df, "Exchange") < 5_000


def test_partition_count_scales_with_patient_count(check_dates, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "2"})
    diagnosis_args = 10_000, f"id % {NUM_PATIENTS + 1}", "id % 100"
    baseline_failures = failures(check_dates(*diagnosis_args))
    monkeypatch.setattr(quality, "PATIENTS_PER_TASK", 100)
    results_df = check_dates(*diagnosis_args)
    assert ", 20), ENSURE_REQUIREMENTS" in get_physical_plan(results_df)
    assert failures(results_df) == baseline_failures


def test_counts_duplicates_and_matches_patients_on_exact_key(spark, tmp_path):
    builder = DatasetBuilder()
    for site, patid in (("a", "b_1"), ("a", "b_1"), ("a", None), (None, "1")):
        builder.add("demographic", site=site, patid=patid, birth_date=day(1))
        builder.diagnose(patid, 0, site=site, diagnosisid=90, loaded_at=LOADED_AT)
    builder.diagnose("b_1", None, site="a").diagnose("1", 0, site="a_b")
    builder.add("death", site="a", patid="only dead", death_date=day(-1))
    builder.diagnose("only dead", 0, site="a", loaded_at=None)
    results_df = site_data_quality(spark, builder.write(tmp_path))
    assert sorted_rows(
        results_df.filter("check_name LIKE 'dx%' AND rows_failed > 0")
    ) == [
        ("a", "dx_after_death", 5, 1),
        ("a", "dx_before_birth", 5, 2),
        ("a", "dx_late", 5, 3),
        ("a", "dx_no_encounter", 5, 5),
        ("a", "dx_no_patient", 5, 2),
        ("a_b", "dx_late", 1, 1),
        ("a_b", "dx_no_encounter", 1, 1),
        ("a_b", "dx_no_patient", 1, 1),
        (None, "dx_late", 1, 1),
        (None, "dx_no_encounter", 1, 1),
        (None, "dx_no_patient", 1, 1),
    ]
