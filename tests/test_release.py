"""Tests for small-cell suppression and de-identification of released data."""

import hmac
from collections import Counter
from datetime import date, timedelta
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortspark.operators.disclosure import select_cells_to_mask, mask_small_cells
from cohortspark.plans.release import (
    RELEASED_COLUMNS,
    _get_current_records,
    deidentified_release,
    releasable_outcome_cube,
)
from cohortspark.runtime import create_local_dataframe
from cohortspark.sources.tables import Tables
from tests.support import (
    LOADED_AT,
    DatasetBuilder,
    day,
    expected,
    get_physical_plan,
    sorted_rows,
    task_metrics,
)

# Dummy value used only in tests.
SECRET = "not a real secret"


def add_subtotals(leaf_counts):
    counts = Counter()
    for cell, num_patients in leaf_counts.items():
        counts.update(
            dict.fromkeys(product(*((value, None) for value in cell)), num_patients)
        )
    return counts


def get_masked_cells(spark, counts):
    schema = "site string, sex string, age string, patients long, pasc_patients long"
    cube_df = create_local_dataframe(
        spark, ((*cell, count, 0) for cell, count in counts.items()), schema
    )
    result = mask_small_cells(cube_df, cube_df.columns[:3], 10).toArrow()
    assert len(result) == len(counts)
    return {row[:3] for row in sorted_rows(result.filter(result["masked"]))}


def test_masking_scales_to_many_sites(spark):
    leaf_counts = dict.fromkeys(product(map(str, range(7_500)), "fm", "abcdefgh"), 20)
    counts = add_subtotals(leaf_counts | {("7", "f", "a"): 3})
    assert len(counts) > 200_000
    masked = get_masked_cells(spark, counts)
    assert ("7", "f", "a") in masked and Counter(cell[0] for cell in masked) == {
        "7": 4,
        None: 4,
    }


@pytest.mark.parametrize(
    ("sites", "small_share"), [(1, 0.2), (4, 0.1), (40, 0.02), (40, 0.3)]
)
def test_per_site_masking_matches_global_elimination(spark, sites, small_share):
    rng = Random(sites)
    cells = product(map(str, range(sites)), "fmx", "abcde")
    counts = add_subtotals(
        {
            cell: 3 if rng.random() < small_share else rng.randint(11, 99)
            for cell in cells
        }
    )
    ordered_cells = sorted(
        counts, key=lambda cell: (cell[0] is None, -counts[cell], repr(cell))
    )
    small_cells = {cell for cell in counts if counts[cell] <= 10}
    assert get_masked_cells(spark, counts) == select_cells_to_mask(
        ordered_cells, small_cells
    )


def test_small_cell_in_2x2_table_masks_inner_cells_but_not_totals():
    totals = [(None, None), ("a", None), ("b", None), (None, "x"), (None, "y")]
    inner_cells = [("a", "x"), ("a", "y"), ("b", "x"), ("b", "y")]
    assert select_cells_to_mask(totals + inner_cells, {("b", "y")}) == set(inner_cells)
    assert select_cells_to_mask(totals + inner_cells, set()) == set()


def test_masking_protects_all_small_cells_without_redundant_masks(spark, medium_dir):
    cube = {
        row[:4]: row[4:] for row in sorted_rows(expected(medium_dir, "outcome_cube"))
    }
    released = sorted_rows(releasable_outcome_cube(spark, medium_dir, small_limit=2))
    assert [row[:4] for row in released] == list(cube)
    assert all(
        row[5:] == ((None,) * 3 if row[4] else cube[row[:4]]) for row in released
    )
    is_masked = np.array([row[4] for row in released])
    is_small = np.array(
        [bool({n, n_pasc, n - n_pasc} & {1, 2}) for n, n_pasc, _ in cube.values()]
    )
    assert is_masked[is_small].all() and (is_masked & ~is_small).any()

    cells = np.array(list(cube), object)
    leaf_cells = cells[[None not in cell for cell in cube]]
    sum_matrix = (
        (np.equal(cells, None)[:, None] | (cells[:, None] == leaf_cells))
        .all(axis=2)
        .astype(float)
    )
    _, singular_values, right_vectors = np.linalg.svd(sum_matrix[~is_masked])
    null_space_coords = sum_matrix @ right_vectors[(singular_values > 1e-8).sum() :].T
    norms = np.linalg.norm(null_space_coords, axis=1)
    assert (norms[is_small] > 1e-6).all()
    unit_vectors = null_space_coords / np.maximum(norms, 1e-6)[:, None]
    cosine_similarity = np.abs(
        unit_vectors[is_masked & ~is_small] @ unit_vectors[is_small].T
    )
    assert cosine_similarity.max(axis=1) == pytest.approx(1, abs=1e-9)


def test_release_contains_current_dated_records_with_hmac_pseudonyms(
    spark, tmp_path, folder
):
    builder = (
        DatasetBuilder().with_lookups().test("1").diagnose("outside the cohort", 0)
    )
    builder.diagnose("1", 5, "OLD", diagnosisid=90).diagnose(
        "1", 7, "NEW", diagnosisid=90
    )
    builder.diagnose("1", 5, "MOVED", diagnosisid=91).diagnose(
        "2", 5, "MOVED", diagnosisid=91
    )
    for excluded_date in (None, date(1900, 1, 1), date(2022, 7, 31)):
        builder.add("encounter", patid="1", admit_date=excluded_date)
    data_dir = builder.write(tmp_path)
    link_dir = str(tmp_path / "links")
    deidentified_release(
        spark, data_dir, secret="an earlier one", folder=folder, link_folder=link_dir
    )
    audit_df = deidentified_release(
        spark, data_dir, secret=SECRET, folder=folder, link_folder=link_dir
    )

    ((patient_id, pseudonym, shift_days),) = sorted_rows(
        spark.read.parquet(f"{link_dir}/release_links")
    )
    assert (
        pseudonym == hmac.new(SECRET.encode(), b"pseudonym:s_1", "sha256").hexdigest()
    )
    assert 1 <= shift_days <= 365
    shifted_lab_date = day(0) - timedelta(shift_days)
    shifted_dx_date = day(7) - timedelta(shift_days)
    assert sorted_rows(audit_df) == [
        (
            patient_id,
            "diagnosis",
            day(7),
            "NEW",
            None,
            None,
            7,
            pseudonym,
            shifted_dx_date,
        ),
        (
            patient_id,
            "lab_result_cm",
            day(0),
            "antigen",
            "POSITIVE",
            None,
            0,
            pseudonym,
            shifted_lab_date,
        ),
    ]
    released_df = spark.read.parquet(f"{folder}/released_records")
    assert sorted_rows(released_df) == sorted_rows(
        audit_df.drop("syn_pt_id", "event_date")
    )
    with pytest.raises(ValueError, match="inside the folder"):
        deidentified_release(
            spark, data_dir, folder=folder, link_folder=f"{folder}/links"
        )


@pytest.mark.parametrize("name", RELEASED_COLUMNS)
def test_versions_are_range_partitioned_once_without_prior_sort(spark, small_dir, name):
    _, shuffle_subplan = get_physical_plan(
        _get_current_records(Tables(spark, small_dir), name)
    ).split("Exchange ")
    assert shuffle_subplan.startswith("rangepartitioning(site")
    assert "Sort" not in shuffle_subplan


def test_records_with_many_versions_are_reduced_before_shuffle(spark, tmp_path):
    versions_df = spark.range(90_000, numPartitions=6).selectExpr(
        "'s' AS site",
        "if(id % 9 = 0, id, if(id % 2 = 0, -1, NULL)) AS diagnosisid",
        "timestamp_seconds(id) AS loaded_at",
        "'1' AS patid",
        "DATE '2021-03-01' AS admit_date",
        "string(id) AS dx",
    )
    tables = Tables(spark, tmp_path, given={"diagnosis": versions_df})
    with task_metrics(spark, tmp_path) as tasks:
        codes = sorted_rows(_get_current_records(tables, "diagnosis"), "code")
    assert sorted(int(code) for (code,) in codes) == [
        *range(0, 90_000, 9),
        89_998,
        89_999,
    ]
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 11_000
    )


def test_deduplicates_edge_case_versions_to_at_most_one_row_per_record(spark, tmp_path):
    builder = DatasetBuilder().with_lookups().test("1").test("1", site="t")
    for _ in range(2):
        builder.diagnose("1", 1, "COPY", diagnosisid=90, loaded_at=LOADED_AT)
    builder.diagnose("1", 2, "OTHER SITE", diagnosisid=90, site="t")
    builder.diagnose("1", 2, "NO SITE", diagnosisid=90, site=None)
    for code in ("TIE B", None, "TIE A"):
        builder.diagnose("1", 3, code, diagnosisid=91, loaded_at=LOADED_AT)
    builder.diagnose("1", 4, None, diagnosisid=92)
    builder.diagnose("1", 4, "NEVER LOADED", diagnosisid=92, loaded_at=None)
    for code in ("NO NUMBER, OLD", "NO NUMBER, NEW"):
        builder.diagnose("1", 5, code, diagnosisid=None)
    builder.diagnose("1", 6, diagnosisid=93).diagnose(None, 6, diagnosisid=93)
    builder.diagnose("1", 7, diagnosisid=94).diagnose("1", None, diagnosisid=94)
    builder.diagnose("2", 8, diagnosisid=95).diagnose(
        "1", 8, "MOVED IN", diagnosisid=95
    )
    audit_df = deidentified_release(spark, builder.write(tmp_path), secret=SECRET)
    diagnosis_df = audit_df.filter("table_name = 'diagnosis'")
    assert sorted_rows(diagnosis_df, "days_from_index", "syn_pt_id", "code") == [
        (1, "s_1", "COPY"),
        (2, "t_1", "OTHER SITE"),
        (3, "s_1", "TIE B"),
        (4, "s_1", None),
        (5, "s_1", "NO NUMBER, NEW"),
        (8, "s_1", "MOVED IN"),
    ]


def test_release_is_sorted_by_pseudonym_across_balanced_files(
    spark, medium_dir, folder
):
    audit_df = deidentified_release(spark, medium_dir, secret=SECRET, folder=folder)
    files = sorted(Path(folder, "released_records").glob("part-*"))
    ids_by_file = [pq.read_table(file)["release_id"].to_pylist() for file in files]
    release_ids = [release_id for file_ids in ids_by_file for release_id in file_ids]
    assert release_ids == [
        release_id for (release_id,) in sorted_rows(audit_df, "release_id")
    ]
    assert len(ids_by_file) == audit_df.rdd.getNumPartitions() > 1
    assert max(map(len, ids_by_file)) < 2 * len(release_ids) / len(ids_by_file)


def test_empty_tables_produce_empty_release(spark, empty_dir, folder):
    assert deidentified_release(
        spark, empty_dir, secret=SECRET, folder=folder
    ).isEmpty()
    assert spark.read.parquet(f"{folder}/released_records").isEmpty()
