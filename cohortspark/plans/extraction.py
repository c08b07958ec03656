"""Jobs that extract tables from the sites, conform their schemas and save them.

A job with a ``skip_failed`` keyword saves the successful sites and a status report for all sites.
It then raises ``SitesFailed`` if any site is missing from its result, unless that keyword is set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.operators.tabulation import profile_tables
from cohortspark.plans.study import Study
from cohortspark.runtime import resolve_output_folder, run_concurrently, union_all
from cohortspark.sources.conform import (
    COLUMN_TYPES,
    TypeRegistry,
    conform,
    build_conversion_report,
)
from cohortspark.sources.extract import Extract, extract_per_site, extract_pooled
from cohortspark.sources.files import save_table
from cohortspark.sources.formats import PARQUET
from cohortspark.sources.sites import PooledSites, PreviewSites, find_referenced_tables
from cohortspark.sources.tables import PATIENT_TABLE_SCHEMAS, Tables
from cohortspark.vocabulary import PATIENT_KEY

DIAGNOSIS_TEMPLATE = """
    SELECT CONCAT('SiteSchema', '_', patid) AS syn_pt_id, patid,
           diagnosisid, enc_type, admit_date, dx, dx_source
    FROM SiteSchema.diagnosis
"""
PRESCRIBING_TEMPLATE = """
    SELECT CONCAT('SiteSchema', '_', patid) AS syn_pt_id, patid,
           prescribingid, rxnorm_cui, rxnorm_name, atc_code, atc_name,
           rx_order_date, rx_start_date, rx_end_date
    FROM SiteSchema.prescribing
"""
LAB_TEMPLATE = """
    SELECT CONCAT('SiteSchema', '_', patid) AS syn_pt_id, patid,
           lab_result_cm_id, lab_loinc, result_date, result_qual, result_modifier,
           result_num, raw_result
    FROM SiteSchema.lab_result_cm
"""
IMMUNIZATION_TEMPLATE = """
    SELECT CONCAT('SiteSchema', '_', patid) AS syn_pt_id, patid,
           immunizationid, vx_code, vx_admin_date, vx_record_date
    FROM SiteSchema.immunization
"""
DEMOGRAPHIC_TEMPLATE = """
    SELECT CONCAT('SiteSchema', '_', patid) AS syn_pt_id, person.*
    FROM SiteSchema.demographic person
"""


def multi_site_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    template: str = DIAGNOSIS_TEMPLATE,
    sites: Sequence[str] | None = None,
    awaited_sites: Sequence[str] = (),
    folder: str | None = None,
    name: str = "diagnosis",
    file_format: str = PARQUET,
) -> DataFrame:
    """Extract diagnoses from every site with one SQL template and return the saved dataset.

    By default, the job queries every site that has delivered data plus the ``awaited_sites``,
    which are expected but may have no source yet. Failed sites are skipped. Each site's status
    and row count are saved alongside the data as ``<name>_report``.
    """
    folder = resolve_output_folder(spark, folder)
    source = _build_pooled_source(spark, data_dir, template)
    sites = [*source.sites, *awaited_sites] if sites is None else sites
    extract = extract_pooled(source, template, sites, folder, name, file_format)
    save_table(extract.report(), folder, f"{name}_report")
    return extract.read()


def per_site_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    template: str = PRESCRIBING_TEMPLATE,
    sites: Sequence[str] | None = None,
    folder: str | None = None,
    name: str = "prescribing",
    file_format: str = PARQUET,
    resume: bool = False,
) -> DataFrame:
    """Save prescriptions partitioned by site and return the rows of all partitions.

    Only the listed ``sites`` (all by default) are overwritten, and ``resume`` skips those already
    completed. Failed sites are skipped; each site's status is saved as ``<name>_report``.
    """
    folder = resolve_output_folder(spark, folder)
    source = _build_pooled_source(spark, data_dir, template)
    sites = source.sites if sites is None else sites
    extract = extract_per_site(
        source, template, sites, folder, name, file_format, resume=resume
    )
    return extract.conclude(skip_failed=True).dataset.read()


def csv_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: Sequence[str] | None = None,
    folder: str | None = None,
    skip_failed: bool = False,
) -> DataFrame:
    """Save all sites' lab results as CSV and read them back with their schema.

    The round trip preserves quotes, line breaks and padding in free text, and leading zeros in
    codes. The only change is that empty strings are read back as null.
    """
    extract = _run_extract(
        spark, data_dir, LAB_TEMPLATE, sites, folder, "lab_result_cm", "CSV"
    )
    return extract.conclude(skip_failed).read()


def parquet_roundtrip(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: Sequence[str] | None = None,
    folder: str | None = None,
    skip_failed: bool = False,
) -> DataFrame:
    """Save all sites' vaccine doses as compressed Parquet and read them back."""
    extract = _run_extract(
        spark, data_dir, IMMUNIZATION_TEMPLATE, sites, folder, "immunization", PARQUET
    )
    return extract.conclude(skip_failed).read()


def site_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    template: str = DEMOGRAPHIC_TEMPLATE,
    rows: int = 100,
    sites: Sequence[str] | None = None,
    folder: str | None = None,
    skip_failed: bool = False,
) -> DataFrame:
    """Smoke-test an extraction on a few arbitrary demographic rows per site before the full run.

    The rows are saved as ``demographic_test`` to exercise type conversion and writing as well.
    """
    source = _build_pooled_source(spark, data_dir, template)
    sites = source.sites if sites is None else sites
    preview_source = PreviewSites(source, rows)
    folder = resolve_output_folder(spark, folder)
    extract = extract_pooled(
        preview_source, template, sites, folder, "demographic_test"
    )
    return extract.conclude(skip_failed).read()


def cohort_demographics(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    folder: str | None = None,
) -> DataFrame:
    """Save the demographic rows of all patients with any indication in the study period.

    Negative tests count as indications here, so the extract also supports comparison cohorts. It
    is saved as ``demographic`` and keeps every version of a patient's record.
    """
    demographic_df = Study(spark, data_dir, design).demographic_extract()
    return save_table(
        demographic_df, resolve_output_folder(spark, folder), "demographic"
    )


def cohort_diagnoses(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    folder: str | None = None,
) -> DataFrame:
    """Save the diagnosis history of all patients with any indication in the study period.

    The lookback is unbounded because older rows are needed to identify pre-existing conditions.
    The extract is saved as ``diagnosis`` and runs through the end of the study period.
    """
    diagnosis_df = Study(spark, data_dir, design).diagnosis_extract()
    return save_table(diagnosis_df, resolve_output_folder(spark, folder), "diagnosis")


def conform_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    registry: TypeRegistry = COLUMN_TYPES,
    sites: Sequence[str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Save all patient tables with conformed types and report conversion failures per column.

    The report has one row per table and column, with its type and counts of populated rows and
    failed conversions. No rows are dropped.
    """
    folder, tables = resolve_output_folder(spark, folder), Tables(
        spark, data_dir, sites
    )

    def conform_and_save(name: str) -> DataFrame:
        save_table(conform(tables.raw(name), registry), folder, name)
        report_df = build_conversion_report(tables.raw(name), registry)
        return report_df.select(F.lit(name).alias("table_name"), "*")

    return union_all(run_concurrently(spark, conform_and_save, PATIENT_TABLE_SCHEMAS))


def extract_profile(
    spark: SparkSession, data_dir: str, *, sites: Sequence[str] | None = None
) -> DataFrame:
    """Count the rows, patients and sites of each patient table, per site and overall.

    A null site marks a table's total row. Rows without a patient ID are not counted as patients.
    """
    tables = Tables(spark, data_dir, sites)
    return profile_tables({name: tables[name] for name in PATIENT_TABLE_SCHEMAS})


def patient_key(
    spark: SparkSession, data_dir: str, *, sites: Sequence[str] | None = None
) -> DataFrame:
    """List the cross-site key of every patient in any table, to trace results to source records."""
    tables = Tables(spark, data_dir, sites)
    keys_df = union_all(
        tables[name].select("site", "patid", PATIENT_KEY)
        for name in PATIENT_TABLE_SCHEMAS
    )
    return keys_df.dropna().distinct()


def _build_pooled_source(
    spark: SparkSession, data_dir: str, template: str
) -> PooledSites:
    return PooledSites(Tables(spark, data_dir), find_referenced_tables(template))


def _run_extract(
    spark: SparkSession,
    data_dir: str,
    template: str,
    sites: Sequence[str] | None,
    folder: str | None,
    name: str,
    file_format: str,
) -> Extract:
    source = _build_pooled_source(spark, data_dir, template)
    sites = source.sites if sites is None else sites
    folder = resolve_output_folder(spark, folder)
    return extract_pooled(source, template, sites, folder, name, file_format)
