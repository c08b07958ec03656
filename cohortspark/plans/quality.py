"""Jobs that validate and profile site deliveries before downstream use."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import quality, summaries
from cohortspark.operators.lookups import join_lookup
from cohortspark.runtime import resolve_output_folder, union_all
from cohortspark.sources.code_lists import load_definition
from cohortspark.sources.files import save_table
from cohortspark.sources.tables import Tables

EVENT_DATE_COLUMNS = {
    "encounter": "admit_date",
    "diagnosis": "admit_date",
    "lab_result_cm": "result_date",
    "prescribing": "rx_order_date",
    "immunization": "vx_admin_date",
    "death": "death_date",
}


def site_data_quality(
    spark: SparkSession, data_dir: str, *, sites: Sequence[str] | None = None
) -> DataFrame:
    """Score each site on referential integrity, invalid dates, late-arriving rows and invalid codes.

    Returns one row per site and check, with counts of checked and failed rows. The checks are
    defined in ``operators.quality``.
    """
    tables = Tables(spark, data_dir, sites)
    table_names = ("diagnosis", "demographic", "encounter", "prescribing", "death")
    return quality.build_delivery_scorecard(
        **{name: tables.raw(name) for name in table_names}
    )


def delivery_lag(
    spark: SparkSession, data_dir: str, *, sites: Sequence[str] | None = None
) -> DataFrame:
    """Compute delivery lag percentiles per table and site, which limit how recent a study can be."""
    tables = Tables(spark, data_dir, sites)
    delays = union_all(
        quality.count_delivery_delays(tables.raw(name), F.col(date_col)).withColumn(
            "table_name", F.lit(name)
        )
        for name, date_col in EVENT_DATE_COLUMNS.items()
    )
    return quality.compute_delay_percentiles(delays, ["table_name", "site"])


def diagnosis_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: Sequence[str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Validate and save the diagnoses, and return the quarantined rows with a rejection reason.

    A single write produces ``checked_diagnosis/verdict=passed`` and ``verdict=quarantined``, each
    partitioned by site, so every row is in exactly one of them and a rerun overwrites both.
    """
    validated = (
        Tables(spark, data_dir, sites)
        .raw("diagnosis")
        .withColumn("reason", quality.rejection_reason())
        .withColumn(
            "verdict",
            F.when(F.col("reason").isNull(), "passed").otherwise("quarantined"),
        )
    )
    folder = resolve_output_folder(spark, folder)
    num_partition_dirs = 2 * validated.select("site").distinct().count()
    saved = save_table(
        validated,
        folder,
        "checked_diagnosis",
        partition_by=["verdict", "site"],
        folders=num_partition_dirs,
    )
    quarantined = saved.filter(F.col("verdict") == "quarantined")
    return quarantined.select(
        "site", "diagnosisid", "patid", "admit_date", "dx", "reason"
    )


def approx_patient_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: Sequence[str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Estimate the distinct patient count for each code family, per year and overall.

    The sketches per site, family and year are saved as ``patient_sketches``. Any subset can later
    be passed to ``summaries.estimate_distinct_patients`` without rescanning the diagnoses.
    """
    sketches = summaries.patient_sketches(Tables(spark, data_dir, sites)["diagnosis"])
    saved = save_table(
        sketches, resolve_output_folder(spark, folder), "patient_sketches"
    )
    return summaries.estimate_distinct_patients(saved)


def approx_lab_quantiles(
    spark: SparkSession, data_dir: str, *, sites: Sequence[str] | None = None
) -> DataFrame:
    """Profile each lab test's values per site to detect unit mismatches before pooling.

    Returns the 5th, 50th and 95th percentiles. Rows with a null site aggregate all sites.
    """
    return summaries.compute_lab_quantiles(
        Tables(spark, data_dir, sites).raw("lab_result_cm")
    )


def approx_frequent_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    one_in: int = 200,
    sites: Sequence[str] | None = None,
) -> DataFrame:
    """Find each site's most frequent diagnosis codes outside the outcome definition.

    A code is returned if it accounts for at least ``1 / one_in`` of those rows. Codes are not
    normalized, so frequent misspellings are reported separately.
    """
    tables = Tables(spark, data_dir, sites)
    definition = load_definition(tables["pasc_definition"], stringent_only=False)
    outcome_codes = definition.select(F.col("i10_code").alias("dx"))
    unmatched = join_lookup(
        tables.raw("diagnosis").dropna(subset="dx"), outcome_codes, "dx", "left_anti"
    )
    return summaries.find_frequent_codes(unmatched, one_in)
