"""Jobs that derive dated COVID-19 indications from labs, diagnoses and prescriptions."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.operators import indications
from cohortspark.plans.study import EVENT_TABLES, Study, get_stored_kinds
from cohortspark.runtime import resolve_output_folder
from cohortspark.sources.extract import Extract, refresh_sites, run_label
from cohortspark.sources.filesystem import child_path
from cohortspark.sources.site_dataset import SiteDataset
from cohortspark.sources.sites import PooledSites, SiteSource
from cohortspark.sources.tables import Tables
from cohortspark.vocabulary import COVID_DX, LAB, PAXLOVID

# Source table for each indication kind that build_indications accepts.
SOURCE_TABLES = {
    "diagnosis": "diagnosis",
    "lab": "lab_result_cm",
    "paxlovid": "prescribing",
}


def indication_table(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    folder: str | None = None,
    resume: bool = False,
    skip_failed: bool = False,
) -> DataFrame:
    """Rebuild the stored indications for the design's sites and return the full stored table.

    Other sites' partitions are unchanged. With ``resume``, sites completed by an interrupted run
    are skipped. Each site's status is saved as ``indications_report``. A failed site keeps its
    stale rows, so the job then raises ``SitesFailed`` unless ``skip_failed`` is set.
    """
    source = PooledSites(Tables(spark, data_dir, given=design.inputs), EVENT_TABLES)
    sites = source.sites if design.sites is None else design.sites
    folder = resolve_output_folder(spark, folder)
    extract = store_indications(source, sites, data_dir, design, folder, resume)
    return extract.conclude(skip_failed).dataset.read()


def build_indications(
    spark: SparkSession,
    data_dir: str,
    *,
    kinds: Sequence[str] = ("diagnosis", "lab"),
    sites: Sequence[str] | None = None,
) -> DataFrame:
    """Build indications of the given kinds, selecting lab tests by the fixed LOINC list.

    The supported kinds are ``diagnosis``, ``lab`` and ``paxlovid``. Use this for extracts that do
    not include the lab test lookup.
    """
    tables = Tables(spark, data_dir, sites)
    inputs = {
        name: tables[name] for kind, name in SOURCE_TABLES.items() if kind in kinds
    }
    return indications.build_indications(kinds, **inputs)


def extended_indications(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Build lab indications plus one indication kind for each of the design's code sets.

    By default this extends the stored kinds with complications, coded long COVID and remdesivir,
    which the remaining cohort criteria filter on. Each source row produces one output row.
    """
    return Study(spark, data_dir, design).indications(design.all_kinds)


def dx_indications(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """List COVID-19 diagnoses as indications, with their encounter type."""
    return Study(spark, data_dir, design).indications([COVID_DX])


def lab_indications(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """List COVID-19 test results as positive or negative indications."""
    return Study(spark, data_dir, design).indications([LAB])


def rx_indications(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """List Paxlovid prescriptions that started during the pandemic as indications."""
    return Study(spark, data_dir, design).indications([PAXLOVID])


def study_window(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Return the indications that have a patient key and fall within the study period."""
    return Study(spark, data_dir, design).indications_in_period()


def store_indications(
    source: SiteSource,
    sites: Sequence[str],
    lookup_dir: str,
    design: StudyDesign,
    folder: str,
    resume: bool = False,
) -> Extract:
    """Rebuild the sites' folders of ``folder/indications`` from any kind of source.

    They hold tests, COVID-19 diagnoses, Paxlovid and every further kind in the case definition.
    """
    kinds = get_stored_kinds(design)

    def build_batch(batch: Sequence[str]) -> DataFrame:
        raw_tables = {name: source.table(name, batch) for name in EVENT_TABLES}
        study = Study(
            source.spark, lookup_dir, replace(design, sites=tuple(batch)), **raw_tables
        )
        # Few raw rows are indications, so rebalance to avoid writing many small files.
        return study.indications(kinds).hint("rebalance")

    target = SiteDataset(
        source.spark, child_path(folder, "indications"), contents=kinds
    )
    fingerprint = design_fingerprint(design)
    return refresh_sites(
        target, source.batches(sites), build_batch, label=fingerprint, resume=resume
    )


def design_fingerprint(design: StudyDesign) -> str:
    """Fingerprint the design, ignoring ``sites`` and ``today``, which don't affect a site's rows."""
    return run_label(replace(design, sites=None, today=date.min))
