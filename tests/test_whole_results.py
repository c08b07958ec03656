"""Tests that jobs never silently return partial results or deviate from the requested definition."""

import uuid
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortspark import OnsetWindow, StudyDesign
from cohortspark.design import ALL_CRITERIA, CODED_PASC_DX
from cohortspark.operators import skew
from cohortspark.plans import cohorts, extraction, sensitivity
from cohortspark.plans.analysis import outcome_crosstab
from cohortspark.plans.demographics import age_years
from cohortspark.plans.full_study import full_study_crosstab
from cohortspark.plans.incidence import subphenotype_onset_table
from cohortspark.plans.indications import indication_table
from cohortspark.plans.source_data import COHORT_TEMPLATES, extract_source_data
from cohortspark.plans.study import EVENT_TABLES
from cohortspark.runtime import create_local_dataframe, run_concurrently
from cohortspark.sources.filesystem import read_parquet_columns
from cohortspark.sources.site_dataset import SiteDataset
from cohortspark.sources.sites import DatabaseSites, FileSites, write_to_database
from cohortspark.stats import logistic
from cohortspark.stats.fit import ConvergenceWarning
from tests.support import (
    DatasetBuilder,
    assert_tables_equal,
    day,
    expected,
    get_physical_plan,
    sorted_rows,
    run_sql,
)


def write_to_derby(rows, table, options):
    """Insert rows with their null columns omitted, as Spark cannot write a null VARCHAR to Derby."""
    write_to_database(rows.limit(0), table, options)
    non_null_cols = F.array_compact(
        F.array(*(F.when(F.isnotnull(name), name) for name in rows.columns))
    )
    for (names,) in rows.select(non_null_cols).distinct().collect():
        rows.filter(non_null_cols == F.lit(names)).select(names).write.jdbc(
            options["url"], table, "append"
        )


def rewrite_last_file(data_dir, table, existing_files, transform):
    (new_file,) = set(Path(data_dir, f"{table}.parquet").iterdir()) - existing_files
    pq.write_table(transform(pq.read_table(new_file)), new_file)


def test_write_error_is_not_reported_as_site_failure(spark, small_dir, monkeypatch):
    def raise_write_error(*_):
        raise ValueError("no space left")

    monkeypatch.setattr(SiteDataset, "replace_sites", raise_write_error)
    with pytest.raises(ValueError, match="^no space left"):
        extraction.multi_site_extract(spark, small_dir)


def test_missing_column_raises_instead_of_reading_as_null(spark, tmp_path):
    data_dir = DatasetBuilder().with_lookups().test("1").write(tmp_path / "with space")
    rewrite_last_file(
        data_dir, "lab_result_cm", set(), lambda rows: rows.drop(["result_qual"])
    )
    with pytest.raises(ValueError, match="lacks the columns .'result_qual'."):
        cohorts.covid_index_event(spark, data_dir)


def test_column_missing_from_one_of_many_files_raises(spark, tmp_path):
    data_dir = DatasetBuilder().with_lookups().test("1").write(tmp_path)
    labs_dir = Path(data_dir, "lab_result_cm.parquet")
    labs_table = pq.read_table(labs_dir)
    for i in range(199):
        pq.write_table(labs_table, labs_dir / f"more-{i}.parquet")
    labs_df = spark.read.parquet(str(labs_dir))
    assert len(read_parquet_columns(labs_df)) == 200
    pq.write_table(
        labs_table.drop(["result_qual"]), labs_dir / Path(labs_df.inputFiles()[-1]).name
    )
    with pytest.raises(ValueError, match="lacks the columns .'result_qual'."):
        cohorts.covid_index_event(spark, data_dir)


def test_full_study_applies_each_criterion_without_rescanning_sources(
    spark, small_dir, monkeypatch
):
    sampled_columns = []
    monkeypatch.setattr(
        skew, "heavy_keys", lambda rows, key: sampled_columns.append(rows.columns) or []
    )

    def run_both_crosstabs(criterion):
        design = StudyDesign(criteria=(criterion,), sites=("site1", "site2"))
        jobs = (full_study_crosstab, outcome_crosstab)
        return [job(spark, small_dir, design=design).toArrow() for job in jobs]

    for full_study_result, direct_result in run_concurrently(
        spark, run_both_crosstabs, ALL_CRITERIA
    ):
        assert direct_result.num_rows > 1
        assert_tables_equal(full_study_result, direct_result)
    assert not any("dx" in columns for columns in sampled_columns)


@pytest.mark.parametrize("kind", ["files", "database", "database with a work schema"])
def test_templates_select_cohort_from_stored_indications(
    spark, small_dir, tmp_path, folder, monkeypatch, kind
):
    monkeypatch.setattr("cohortspark.sources.sites.write_to_database", write_to_derby)
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    sites = ["site4", "site5"]
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    for site in sites:
        (tmp_path / site).mkdir()
        for name in EVENT_TABLES:
            rows = run_sql(
                small_dir, f"SELECT * EXCLUDE (site) FROM {name} WHERE site = '{site}'"
            )
            pq.write_table(rows, tmp_path / site / f"{name}.parquet")
            if kind != "files":
                df = spark.createDataFrame(rows).drop("raw_result")
                df = df.toDF(*map(str.upper, df.columns)).coalesce(1)
                write_to_derby(df, f"{site}.{name}", {"url": url})
    database = DatabaseSites(
        spark, url, work_schema="study" if "work" in kind else None
    )
    source = FileSites.under(spark, tmp_path) if kind == "files" else database
    template = COHORT_TEMPLATES["diagnosis"].replace(
        "Schema.index_all", "Schema_index_all"
    )
    templates = {"d": template.replace("SiteSchema_", "work.SiteSchema_")}
    datasets = extract_source_data(
        source, [*sites, "gone"], small_dir, folder, templates=templates
    )
    expected_table = expected(small_dir, "cohort_diagnoses").filter(
        pc.field("site").isin(sites)
    )
    assert expected_table.num_rows > 0
    assert_tables_equal(
        datasets["d"].read().select(expected_table.column_names), expected_table
    )


def test_onset_intervals_use_configured_window(spark, tmp_path):
    builder = DatasetBuilder().with_lookups()
    for onset in (14, 29, 30, 100):
        builder.test(str(onset)).diagnose(str(onset), onset)
    design = StudyDesign(window=OnsetWindow(blackout_end=14, horizon=100))
    onset_df = subphenotype_onset_table(spark, builder.write(tmp_path), design=design)
    counts = dict(sorted_rows(onset_df, "subphenotype_interval", "patients"))
    assert counts == {"14-29": 2, "30-59": 1, "60-89": 0, "90+": 1}


def test_patient_without_demographics_is_kept_with_null_age(spark, tmp_path):
    ages_df = age_years(
        spark, DatasetBuilder().with_lookups().test("1").write(tmp_path)
    )
    assert sorted_rows(ages_df) == [("s_1", None, day(0), None, None)]


def test_definition_codes_are_normalized_like_diagnosis_codes(spark, tmp_path):
    builder = DatasetBuilder().with_lookups().define("S17 ", "Injury")
    for patid, code in (("alike", "S17 "), ("clean", "S17"), ("undotted", "r509")):
        builder.test(patid).diagnose(patid, 50, code)
    changes_df = sensitivity.code_spelling_changes(spark, builder.write(tmp_path))
    assert sorted_rows(changes_df, "syn_pt_id", "ccsr_category", "change_type") == [
        ("s_clean", "Injury", "insert"),
        ("s_undotted", "Fever", "insert"),
    ]


@pytest.mark.parametrize(
    "job", [sensitivity.code_spelling_changes, sensitivity.record_correction_changes]
)
def test_sensitivity_jobs_read_full_rows_only_for_relevant_codes(
    spark, small_dir, configure, job
):
    configure({"spark.sql.maxMetadataStringLength": "100000"})
    scans = [
        line
        for line in get_physical_plan(job(spark, small_dir)).splitlines()
        if "FileScan" in line
    ]
    event_scans = [
        line
        for line in scans
        if "diagnosis.parquet" in line or "lab_result_cm." in line
    ]
    assert event_scans and all(
        "(dx," in line or "(lab_loinc," in line for line in event_scans
    )


def test_logistic_fit_warns_when_max_iterations_reached(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 1)
    patients_df = create_local_dataframe(
        spark, [(0, 0), (0, 0), (1, 0), (0, 1), (1, 1)], "y int, x int"
    )
    with pytest.warns(ConvergenceWarning, match="after 1 steps"):
        assert logistic.fit_logistic(patients_df, "y", ["x"]).coefficients is None
