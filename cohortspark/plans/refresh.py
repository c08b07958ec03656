"""Jobs that incrementally update stored tables as new deliveries arrive."""

from collections.abc import Callable
from dataclasses import replace
from datetime import MAXYEAR, date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.functions.dates import utc_date
from cohortspark.operators.changes import (
    DELETE,
    FINDING_KEYS,
    FINDING_SCHEMA,
    diff_findings,
    content_digest,
)
from cohortspark.operators.demographics import DEMOGRAPHIC_COLUMNS
from cohortspark.operators.lookups import filter_by_codes
from cohortspark.operators.skew import filter_by_keys
from cohortspark.plans.study import Study
from cohortspark.runtime import collect_at_most, materialize, resolve_output_folder
from cohortspark.sources.extract import run_label
from cohortspark.sources.files import save_table
from cohortspark.sources.filesystem import child_path
from cohortspark.sources.stored_table import StoredTable
from cohortspark.sources.tables import Tables
from cohortspark.vocabulary import SITE_PATIENT_KEYS, PATIENT_KEY

CURRENT_DEMOGRAPHIC_SCHEMA = """
    site string, patid string, birth_date date, sex string, race string, hispanic string,
    first_loaded_at timestamp, loaded_at timestamp"""


def demographic_upsert(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Upsert each year's delivery into the current demographics table and return its contents.

    A rerun on the same folder skips deliveries that are already merged, so an interrupted run can
    resume. Deliveries are identified by content digest; a year is merged again if any row differs.
    """
    table = current_demographic_table(spark, resolve_output_folder(spark, folder))
    versions = Tables(spark, data_dir).raw("demographic")
    digests = versions.groupBy(F.year(utc_date("loaded_at"))).agg(
        content_digest(versions)
    )
    for year, digest in sorted(collect_at_most(digests, MAXYEAR, "years")):
        start, end = (datetime(y, 1, 1, tzinfo=timezone.utc) for y in (year, year + 1))
        delivery = versions.filter(
            (F.col("loaded_at") >= start) & (F.col("loaded_at") < end)
        )
        table.merge(
            f"{year}-{digest}",
            delivery.withColumn("first_loaded_at", F.col("loaded_at")),
        )
    return table.read()


def incidence_refresh_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    since: datetime = datetime(2022, 3, 1, tzinfo=timezone.utc),
    folder: str | None = None,
) -> DataFrame:
    """Refresh the stored incident conditions and return the inserts, updates and deletes.

    The stored table must reflect at least all rows loaded before ``since``; if it does not exist,
    it is first built from exactly those rows. Only patients with newer rows are recomputed, unless
    the design or a code list has changed since the last write, which triggers a full recompute.
    Each refresh's change set is saved alongside the table as ``changes-<version>``.
    """
    folder = resolve_output_folder(spark, folder)
    path = child_path(folder, "incident_conditions")
    table = StoredTable(spark, path, FINDING_SCHEMA, FINDING_KEYS)
    tables = Study(spark, data_dir, design).tables

    def build_filtered_study(filter_fn: Callable[[DataFrame], DataFrame]) -> Study:
        filtered_tables = {
            name: filter_fn(tables[name]) for name in design.index_tables
        }
        return Study(spark, data_dir, design, **filtered_tables)

    is_new_row = F.col("loaded_at") >= since
    fingerprint = _rules_fingerprint(tables, design)
    if not table.version():
        baseline = build_filtered_study(
            lambda df: df.filter(~is_new_row)
        ).new_conditions
        table.merge(f"baseline-{fingerprint}", baseline)

    affected_patients = None
    if table.labels()[-1].endswith(fingerprint):
        incremental_study = build_filtered_study(lambda df: df.filter(is_new_row))
        affected_patients = materialize(_get_patients_with_evidence(incremental_study))

    def filter_to_affected(df: DataFrame) -> DataFrame:
        return (
            df
            if affected_patients is None
            else filter_by_keys(df, affected_patients, PATIENT_KEY)
        )

    recomputed = build_filtered_study(filter_to_affected).new_conditions
    name = f"changes-{table.version()}"
    changes = save_table(
        diff_findings(filter_to_affected(table.read()), recomputed), folder, name
    )
    if not changes.isEmpty():
        is_delete = F.col("change_type") == DELETE
        column_mapping = {"new_days": "days_incidence", "new_date": "date_incidence"}
        upserts = changes.filter(~is_delete).withColumnsRenamed(column_mapping)
        table.merge(f"{name}-{fingerprint}", upserts, changes.filter(is_delete))
    return changes


def current_demographic_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the stored demographics table, which keeps the latest record for each patient."""
    path = child_path(folder, "current_demographic")
    return StoredTable(
        spark,
        path,
        CURRENT_DEMOGRAPHIC_SCHEMA,
        SITE_PATIENT_KEYS,
        combine=_get_latest_with_first_load_time,
    )


def _get_latest_with_first_load_time(versions: DataFrame) -> DataFrame:
    latest = F.max(F.struct("loaded_at", *DEMOGRAPHIC_COLUMNS)).alias("latest")
    first_loaded_at = F.min("first_loaded_at").alias("first_loaded_at")
    return (
        versions.groupBy(SITE_PATIENT_KEYS)
        .agg(latest, first_loaded_at)
        .select(*SITE_PATIENT_KEYS, "first_loaded_at", "latest.*")
    )


def _rules_fingerprint(tables: Tables, design: StudyDesign) -> str:
    """Fingerprint the design and lookup tables, the only non-patient inputs to the findings."""
    lookups = (tables[name] for name in ("covid_tests", "pasc_definition"))
    digests = [lookup.agg(content_digest(lookup)).first()[0] for lookup in lookups]
    return run_label(replace(design, today=date.min), *digests)


def _get_patients_with_evidence(study: Study) -> DataFrame:
    """Return the patients with any row that can affect an index date or an outcome."""
    indications = study.indications_in_period(study.design.index_kinds)
    diagnoses = filter_by_codes(
        study.history, "dx", study.definition.select("i10_code")
    )
    return (
        indications.select(PATIENT_KEY).union(diagnoses.select(PATIENT_KEY)).distinct()
    )
