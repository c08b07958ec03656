"""Tests for behavior at cluster scale: physical plans, skewed keys and large lookup tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortspark.design import StudyDesign
from cohortspark.jobs import discover_jobs
from cohortspark.operators import lookups, skew
from cohortspark.operators.onsets import align_event_days_to_index
from cohortspark.operators.ordering import with_row_number
from cohortspark.plans.extraction import DIAGNOSIS_TEMPLATE
from cohortspark.plans.indications import design_fingerprint, indication_table
from cohortspark.plans.source_data import COHORT_TEMPLATES
from cohortspark.runtime import get_shared_folder
from cohortspark.sources.site_dataset import SiteDataset
from cohortspark.sources.sites import PooledSites
from cohortspark.sources.tables import Tables
from tests.support import assert_tables_equal, expected, get_physical_plan, sorted_rows

JOBS = discover_jobs()
NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("covid_index_event", 1),
        ("case_definition_overlap", 1),
        ("incident_conditions", 2),
        ("patient_outcome", 2),
        ("blackout_sensitivity", 2),
        ("outcome_definition_agreement", 2),
        ("followup_time", 2),
        ("outcome_cube", 2),
        ("study_covariates", 3),
    ],
)
def test_index_is_computed_once_and_reused(
    spark, small_dir, configure, monkeypatch, name, scans
):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    monkeypatch.setattr(skew, "heavy_keys", lambda df, key: ["site1_1"])
    plan = get_final_plan(JOBS[name](spark, small_dir))
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*admit_date#\d+,dx#", plan)) == scans
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "100000"})
    plan = get_final_plan(JOBS["incident_conditions"](spark, small_dir))
    (scan,) = [line for line in plan.splitlines() if "In(dx, [" in line]
    assert "LessThanOrEqual(admit_date,2022-07-30)" in scan
    assert "IsNotNull(patid)" in scan
    assert scan.endswith("struct<site:string,patid:string,admit_date:date,dx:string>")


def test_template_scans_pooled_sites_once_without_shuffle(spark, small_dir, configure):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    source = PooledSites(Tables(spark, small_dir))
    plan = get_physical_plan(source.query(DIAGNOSIS_TEMPLATE, source.sites))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


def test_cohort_template_scans_pooled_table_once_for_all_sites(
    spark, small_dir, folder
):
    indication_table(spark, small_dir, folder=folder)
    indications = SiteDataset(spark, f"{folder}/indications")
    source = PooledSites(Tables(spark, small_dir)).with_indications(indications)
    template = COHORT_TEMPLATES["diagnosis"].replace(
        "SiteSchema.index", "work.SiteSchema_index"
    )
    template = template.replace("StudyStart", "2020-03-01").replace(
        "StudyEnd", "2022-07-30"
    )
    assert source.batches(source.sites, template) == [source.sites]
    df = source.query(template, source.sites).select(
        "site", "syn_pt_id", "admit_date", "dx"
    )
    assert len(re.findall(r"FileScan parquet \[[^\]]*dx#", get_final_plan(df))) == 1
    assert_tables_equal(df, expected(small_dir, "cohort_diagnoses"))


def test_site_filter_on_extract_uses_partition_pruning(spark, small_dir):
    site_df = indication_table(spark, small_dir).filter("site = 'site2'")
    assert re.search(
        r"DataFilters: \[\].*PartitionFilters: \[[^\]]", get_physical_plan(site_df)
    )


@pytest.mark.parametrize("how", skew.JOIN_TYPES)
def test_salted_join_matches_regular_join(spark, how):
    key_expr = (
        "if(id % 3 = 0, 0, if(id % 4 = 0, 1, if(id % 50 = 0, NULL, id % 500))) AS key"
    )
    skewed_df = spark.range(60_000).selectExpr(key_expr, "id % 7 AS value")
    lookup_df = spark.range(0, 500, 2).selectExpr(
        "id AS key", "explode(array(1, 2)) AS other"
    )
    assert skew.heavy_keys(skewed_df, "key") == [0, 1]
    assert_tables_equal(
        skew.salted_join(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    "name",
    [
        "analytic_flat_file",
        "cohort_diagnoses",
        "index_candidates",
        "align_to_index",
        "incident_conditions_prealigned",
        "code_wide_scan",
        "lab_change_after_index",
    ],
)
def test_configured_heavy_patients_skip_skew_detection(
    spark, small_dir, monkeypatch, name
):
    monkeypatch.setattr(
        skew, "heavy_keys", lambda df, key: pytest.fail("The input was sampled")
    )
    design = StudyDesign(heavy_patients=("site1_999999999",))
    assert_tables_equal(
        JOBS[name](spark, small_dir, design=design), expected(small_dir, name)
    )


def test_design_fingerprint_ignores_heavy_patients():
    assert design_fingerprint(
        StudyDesign(heavy_patients=("s_1",))
    ) == design_fingerprint(StudyDesign())


def test_salting_spreads_exact_duplicates_across_partitions(spark, configure):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    skewed_df = spark.range(300_000, numPartitions=60).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(300_000).selectExpr("id + 0 AS key")
    assert largest_task_share(skewed_df.join(lookup_df, "key")) > 0.4
    assert largest_task_share(skew.salted_join(skewed_df, lookup_df, "key")) < 0.22


def test_skewed_patient_events_are_reduced_before_index_join(spark, configure):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    events_df = spark.range(300_000).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS syn_pt_id",
        "DATE '2020-01-01' + int(id % 1000) AS admit_date",
    )
    index_df = spark.range(300_000).selectExpr(
        "string(id) AS syn_pt_id", "DATE '2021-01-01' AS index_date"
    )
    assert largest_task_share(align_event_days_to_index(events_df, index_df)) < 0.15


def test_rows_are_numbered_globally_across_partitions(spark, configure):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    numbered_df = with_row_number(spark.range(5_000).repartition(7), [F.desc("id")])
    assert sorted_rows(numbered_df) == [(n, 5_000 - n, 5_000) for n in range(5_000)]
    assert largest_task_share(numbered_df) < 0.6


@pytest.mark.parametrize(
    "name",
    [
        "incident_conditions_prealigned",
        "charlson_repaired",
        "ari_lookup",
        "approx_frequent_codes",
        "monthly_incidence_by_system",
        "outcome_definition_agreement",
        "cohort_diagnoses",
        "analytic_flat_file",
        "code_wide_scan",
        "lab_change_after_index",
        "stream_weekly_positivity",
    ],
)
def test_results_are_unchanged_with_large_lookups_and_many_skewed_keys(
    spark, awkward_dir, configure, monkeypatch, name
):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "HEAVY_KEY_ROWS", 1)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 0.1)
    assert_tables_equal(JOBS[name](spark, awkward_dir), expected(awkward_dir, name))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
