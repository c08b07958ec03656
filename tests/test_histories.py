"""Compare jobs over full diagnosis histories with in-memory reference implementations."""

import statistics
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortspark.jobs import get_reference_sql
from cohortspark.plans.comparison import history_balanced_risk
from cohortspark.plans.profiles import aligned_patient_profile, diagnosis_trajectories
from tests.support import (
    DatasetBuilder,
    assert_tables_equal,
    expected,
    sorted_rows,
    run_sql,
)

AGE_BAND_STARTS = (0, 1, 5, 10, 16, 21, 36, 46, 56, 66)


def test_profiles_require_only_aligned_diagnoses_and_code_lists(
    spark, small_dir, tmp_path, folder
):
    pq.write_table(expected(small_dir, "align_to_index"), tmp_path / "aligned.parquet")
    profiles_df = aligned_patient_profile(
        spark,
        str(tmp_path),
        aligned=f"{tmp_path}/aligned.parquet",
        definition=f"{small_dir}/pasc_definition.parquet",
        mapping=f"{small_dir}/charlson_mapping.parquet",
        folder=folder,
    )
    assert_tables_equal(profiles_df, expected(small_dir, "aligned_patient_profile"))
    names = (
        expected(small_dir, "outcome_definition")["pasc_name_simple"]
        .drop_null()
        .to_pylist()
    )
    for matrix in ("first_offset_matrix", "first_date_matrix", "status_matrix"):
        assert spark.read.parquet(f"{folder}/{matrix}").columns[1:] == sorted(
            set(names)
        )
    scores = sorted_rows(
        spark.read.parquet(f"{folder}/charlson_weights"), "syn_pt_id", "cci_score"
    )
    assert scores == sorted_rows(
        expected(small_dir, "charlson_score"), "syn_pt_id", "cci_score"
    )


def test_trajectories_match_hand_computed_values(spark, tmp_path):
    builder = DatasetBuilder().with_lookups()
    for patid, days in {
        "1": (31, 40, 180),
        "2": (40, 50, 61),
        "3": (40, 40, 181),
    }.items():
        builder.test(patid).diagnose(patid, 45, "NI").diagnose(patid, -8, "D00")
        for offset, code in zip((*days, 99), ("A00.1", "B00", "C00", "D00")):
            builder.diagnose(patid, offset, code)
    assert sorted_rows(
        diagnosis_trajectories(spark, builder.write(tmp_path), min_patients=2)
    ) == [
        ("A00", 1, 3, None, 40),
        ("A00>B00", 2, 2, 2 / 3, 45),
        ("A00>B00>C00", 3, 2, 1, 120.5),
        ("A00>C00", 2, 2, 2 / 3, 120.5),
        ("B00", 1, 3, None, 40),
        ("B00>C00", 2, 2, 2 / 3, 120.5),
        ("C00", 1, 2, None, 120.5),
    ]


def test_trajectories_match_in_memory_search(spark, medium_dir):
    first_offsets = defaultdict(dict)
    aligned = sorted_rows(
        expected(medium_dir, "align_to_index"), "days_from_index", "syn_pt_id", "dx"
    )
    for offset, patient, code in aligned:
        if len(code or "") >= 3 and (offset <= -8 or 31 <= offset <= 180):
            first_offsets[patient].setdefault(code[:3], offset)

    def mine_sequences(prefix, last_onsets):
        extensions = defaultdict(dict)
        for patient, last_onset in last_onsets.items():
            for family, onset in first_offsets[patient].items():
                if onset > last_onset:
                    extensions[(*prefix, family)][patient] = onset
        for sequence, onsets in extensions.items():
            if len(onsets) >= 3:
                confidence = len(onsets) / len(last_onsets) if prefix else None
                yield ">".join(sequence), len(sequence), len(
                    onsets
                ), confidence, statistics.median(onsets.values())
                yield from mine_sequences(sequence, onsets)

    expected_rows = sorted(mine_sequences((), dict.fromkeys(first_offsets, 0)))
    assert max(row[1] for row in expected_rows) > 1
    assert (
        sorted_rows(diagnosis_trajectories(spark, medium_dir, min_patients=3))
        == expected_rows
    )


def test_balanced_risks_match_newton_raphson_reference(spark, small_dir, folder):
    arms = sorted_rows(expected(small_dir, "study_arms"))
    latest = sorted_rows(
        expected(small_dir, "latest_demographics"), "syn_pt_id", "sex", "birth_date"
    )
    demographics = {patient: rest for patient, *rest in latest}
    features, index_dates, is_case = {}, {}, {}
    for patient, site, index_date, case in (
        row for row in arms if row[0] in demographics
    ):
        sex, birth_date = demographics[patient]
        age = round((index_date - birth_date).days / 365.2425) if birth_date else -1
        band = sum(age >= start for start in AGE_BAND_STARTS)
        features[patient] = {
            ("site", site),
            ("sex", sex),
            ("age", band),
            index_date.replace(day=1),
        }
        index_dates[patient], is_case[patient] = index_date, case
    history_sql = "SELECT site || '_' || patid, admit_date, dx FROM diagnosis WHERE length(dx) >= 3"
    for patient, admit_date, code in sorted_rows(
        run_sql(small_dir, f"{history_sql} AND admit_date NOTNULL")
    ):
        if patient in index_dates and (admit_date - index_dates[patient]).days <= -8:
            features[patient].add(code[:3])

    predictors = list(set().union(*features.values()))
    x = np.array(
        [[1, *(term in active for term in predictors)] for active in features.values()],
        float,
    )
    y = np.array(list(is_case.values()))
    ridge = np.array([0, *[10] * len(predictors)])
    coefficients = np.zeros(len(ridge))
    for _ in range(8):
        p = 1 / (1 + np.exp(-x @ coefficients))
        hessian = x.T * (p * (1 - p)) @ x + np.diag(ridge)
        coefficients += np.linalg.solve(hessian, x.T @ (y - p) - ridge * coefficients)
    weights = dict(zip(features, np.abs(y - p)))

    result = sorted_rows(history_balanced_risk(spark, small_dir, folder=folder))
    saved_weights = sorted_rows(
        spark.read.parquet(f"{folder}/overlap_weights"), "syn_pt_id", "weight"
    )
    assert dict(saved_weights) == pytest.approx(weights, abs=1e-6)
    assert spark.read.parquet(f"{folder}/history_balance").count() == len(predictors)

    tagged_sql = (
        f"FROM ({get_reference_sql('tag_category')}) WHERE admit_date <= '2022-07-30'"
    )
    first_offsets = {}
    columns = "admit_date", "syn_pt_id", "ccsr_category"
    for admit_date, *key in sorted_rows(run_sql(small_dir, tagged_sql), *columns):
        offset = (admit_date - index_dates[key[0]]).days if key[0] in index_dates else 0
        if offset <= -8 or 31 <= offset <= 180:
            first_offsets.setdefault(tuple(key), offset)
    for category, *values in result:
        counts, risks = [], []
        for arm in (True, False):
            offsets = {
                pt_id: first_offsets.get((pt_id, category), 0)
                for pt_id in features
                if is_case[pt_id] == arm
            }
            at_risk = {
                pt_id: offset > 0 for pt_id, offset in offsets.items() if offset >= 0
            }
            counts.append(len(at_risk))
            risks.append(
                np.average(
                    list(at_risk.values()), weights=[weights[k] for k in at_risk]
                )
            )
        assert values[:4] == pytest.approx([*counts, *risks], rel=1e-6)
        assert values[4] == (
            pytest.approx(risks[0] / risks[1], rel=1e-6) if risks[1] else None
        )
