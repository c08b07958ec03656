"""Extraction across source types, including site failures, schema differences and reruns."""

import uuid
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortspark import StudyDesign
from cohortspark.plans import extraction
from cohortspark.plans.analysis import outcome_crosstab
from cohortspark.plans.full_study import full_study_crosstab, run_study
from cohortspark.plans.study import EVENT_TABLES
from cohortspark.runtime import create_local_dataframe
from cohortspark.sources.conform import conform
from cohortspark.sources.files import save_table
from cohortspark.sources.sites import FileSites, PooledSites
from cohortspark.sources.tables import PATIENT_TABLE_SCHEMAS, Tables
from tests.support import (
    DatasetBuilder,
    assert_tables_equal,
    day,
    expected,
    sorted_rows,
    run_sql,
)

SQL_TEMPLATE = (
    "SELECT CONCAT('SiteSchema', '_', patid) AS syn_pt_id, t.* FROM SiteSchema.visit t;"
)


class SiteFolder:
    """A source directory containing one ``visit`` table per site."""

    def __init__(self, spark, root):
        self.root = root
        self.source = FileSites.under(spark, str(root))

    def deliver(self, site, **columns):
        table_dir = self.root / site / "visit.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), table_dir / "part-0.parquet")

    def damage(self, site):
        # Simulate a corrupt part file that is only read after the valid one.
        (self.root / site / "visit.parquet" / "part-1.parquet").write_text(
            "not Parquet"
        )


@pytest.fixture
def files(spark, tmp_path):
    site_folder = SiteFolder(spark, tmp_path / "sites")
    site_folder.deliver("a", patid=["1", "2"])
    site_folder.deliver("b", patid=["1"])
    return site_folder


def read_saved_patients(spark, folder):
    """Read the saved patient IDs directly from Parquet, ignoring load manifests."""
    return [
        row[0]
        for row in sorted_rows(spark.read.parquet(f"{folder}/visit"), "syn_pt_id")
    ]


@pytest.mark.parametrize("name", ["", "..", "../elsewhere", "a/b"])
def test_save_table_rejects_path_traversal(spark, folder, name):
    with pytest.raises(ValueError):
        save_table(spark.range(1), folder, name)


def test_pooled_extract_isolates_failing_site(spark, tmp_path, folder):
    builder = DatasetBuilder()
    for site, patid in (("a", "1"), ("b", "not a number"), ("c", "3")):
        builder.add("death", site=site, patid=patid)
    template = "SELECT CAST(patid AS INT) AS number FROM SiteSchema.death"
    saved_df = extraction.multi_site_extract(
        spark,
        builder.write(tmp_path),
        template=template,
        awaited_sites=["new"],
        folder=folder,
    )
    assert sorted_rows(saved_df) == [("a", 1), ("c", 3)]
    report_df = spark.read.parquet(f"{folder}/diagnosis_report")
    assert sorted_rows(report_df, "site", "status", "saved_rows") == [
        ("a", "loaded", 1),
        ("b", "failed", 0),
        ("c", "loaded", 1),
        ("new", "failed", 0),
    ]


def test_per_site_extract_writes_only_listed_sites(spark, tmp_path, folder):
    def list_partition_files(site):
        return set(Path(folder).glob(f"prescribing/site={site}/*.csv"))

    def extract(**kwargs):
        data_dir = (
            DatasetBuilder()
            .prescribe("1", 0, site="a")
            .prescribe("1", 0, site="b")
            .write(tmp_path)
        )
        return extraction.per_site_extract(
            spark, data_dir, folder=folder, file_format="csv", **kwargs
        )

    assert sorted_rows(extract(), "site") == [("a",), ("b",)]
    original_files = list_partition_files("a")
    assert sorted_rows(extract(sites=["b"]), "site") == [("a",), ("b",), ("b",)]
    assert list_partition_files("a") == original_files != set()


def test_preview_limits_rows_per_site(spark, data_dir, folder):
    preview = extraction.site_preview(spark, data_dir, folder=folder).toArrow()
    columns = "site, site || '_' || patid, birth_date, sex, race, hispanic, loaded_at"
    source_rows = sorted_rows(run_sql(data_dir, f"SELECT {columns} FROM demographic"))
    counts = run_sql(
        data_dir, "SELECT site, least(count(*), 100) FROM demographic GROUP BY site"
    )
    assert sorted_rows(
        preview.group_by("site").aggregate([([], "count_all")])
    ) == sorted_rows(counts)
    for row in sorted_rows(preview):
        source_rows.remove(row)
    assert spark.read.parquet(f"{folder}/demographic_test").count() == preview.num_rows


def test_conform_schema_saves_tables_and_reports_counts(spark, awkward_dir, folder):
    report_rows = sorted_rows(
        extraction.conform_schema(spark, awkward_dir, folder=folder)
    )
    report = {(table, column): tuple(rest) for table, column, *rest in report_rows}
    start_dates = expected(awkward_dir, "dated_prescriptions")["rx_start_date"]
    expected_report = {}
    for table, schema in PATIENT_TABLE_SCHEMAS.items():
        raw = run_sql(awkward_dir, f"FROM {table}")
        for column, dtype in map(str.split, schema.split(",")):
            before = after = len(raw[column].drop_null())
            if column == "rx_start_date":
                dtype = "date"
                after = len(start_dates.drop_null())
            name = "syn_pt_id" if column == "patid" else column
            expected_report[table, name] = (
                "float" if dtype == "double" else dtype,
                after,
                before - after,
            )
        saved_df = spark.read.parquet(f"{folder}/{table}")
        assert saved_df.count() == raw.num_rows
        assert_tables_equal(conform(saved_df), saved_df)
    assert report == expected_report


def test_conform_accepts_custom_type_registry(spark):
    late_evening = datetime(2021, 5, 1, 23, 30, tzinfo=timezone.utc)
    df = create_local_dataframe(
        spark,
        [("7.0", "x", late_evening)],
        "dose string, `a.b` string, given timestamp",
    )
    registry = {"dose": "int", "a.*": "double", "given": "date", "absent": "date"}
    assert sorted_rows(conform(df, registry)) == [(7, None, date(2021, 5, 1))]


def test_schema_errors_include_column_name(spark, tmp_path):
    pq.write_table(
        pa.table({"concept_code": [1], "concept_name": ["x"]}),
        tmp_path / "covid_tests.parquet",
    )
    assert Tables(spark, str(tmp_path)).layout_problems() == [
        "covid_tests.concept_code should be string but is bigint",
        "covid_tests.test_type should be string but is missing",
    ]


class SimulatedInterrupt(BaseException):
    """Simulates process termination, which per-site error handlers must not swallow."""


class FaultInjectingSites(PooledSites):
    """Pooled source that records table reads and raises ``error`` for a given site and table."""

    def __init__(self, tables, site=None, table=None, error=None):
        super().__init__(tables)
        self.fault = (site, table)
        self.error = error
        self.tables_read = set()

    def table(self, name, sites):
        self.tables_read.add(name)
        if any((site, name) == self.fault for site in sites):
            raise self.error
        return super().table(name, sites)


def test_interrupted_study_resumes_from_saved_extracts(spark, small_dir, folder):
    tables = Tables(spark, small_dir)
    failing_source = FaultInjectingSites(
        tables, "site2", "demographic", SimulatedInterrupt()
    )
    with pytest.raises(SimulatedInterrupt):
        run_study(failing_source, failing_source.sites, small_dir, folder)
    spy_source = FaultInjectingSites(tables)
    crosstab_df = run_study(
        spy_source, spy_source.sites, small_dir, folder, resume=True
    )
    assert spy_source.tables_read == {"demographic"}
    assert_tables_equal(crosstab_df, expected(small_dir, "full_study_crosstab"))
    assert_tables_equal(spark.read.parquet(f"{folder}/result/crosstab"), crosstab_df)
    flat_file_df = spark.read.parquet(f"{folder}/result/flat_file")
    assert_tables_equal(flat_file_df, expected(small_dir, "analytic_flat_file"))


def test_study_excludes_site_with_failed_extract(spark, small_dir, folder):
    source = FaultInjectingSites(
        Tables(spark, small_dir), "site2", "demographic", ValueError("gone")
    )
    crosstab_df = run_study(source, ["site1", "site2", "nowhere"], small_dir, folder)
    site1_only_df = full_study_crosstab(
        spark, small_dir, design=StudyDesign(sites=("site1",))
    )
    assert_tables_equal(crosstab_df, site1_only_df)
    assert sorted_rows(
        spark.read.parquet(f"{folder}/result/site_report"), "site", "status"
    ) == [
        ("nowhere", "failed"),
        ("site1", "loaded"),
        ("site2", "failed"),
    ]


def test_study_runs_from_per_site_files(spark, small_dir, tmp_path, folder):
    sites = ("site1", "site2")
    for site in sites:
        for name in ("demographic", *EVENT_TABLES):
            site_table = run_sql(
                small_dir, f"SELECT * EXCLUDE (site) FROM {name} WHERE site = '{site}'"
            )
            (tmp_path / site).mkdir(exist_ok=True)
            pq.write_table(site_table, tmp_path / site / f"{name}.parquet")
    crosstab_df = run_study(FileSites.under(spark, tmp_path), sites, small_dir, folder)
    assert_tables_equal(
        crosstab_df, outcome_crosstab(spark, small_dir, design=StudyDesign(sites=sites))
    )
