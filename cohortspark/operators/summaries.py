"""Compact, mergeable summaries of large tables for feasibility queries and site comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.codes import code_family
from cohortspark.functions.values import is_finite
from cohortspark.vocabulary import PATIENT_KEY

# 2**12 registers per HyperLogLog sketch give a standard error of about 1.6%.
SKETCH_BITS = 12

# Approximate quantiles have a rank error of at most 1/1000 of the row count.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def patient_sketches(diagnosis: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct patients per site, code family and year."""
    patient_codes = diagnosis.select(
        "site",
        code_family("dx").alias("code_family"),
        F.year("admit_date").alias("admit_year"),
        PATIENT_KEY,
    )
    return (
        patient_codes.dropna()
        .groupBy("site", "code_family", "admit_year")
        .agg(F.hll_sketch_agg(PATIENT_KEY, SKETCH_BITS).alias("patients"))
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per code family from sketches, by year and overall (null year)."""
    return sketches.groupingSets(
        [["code_family", "admit_year"], ["code_family"]], "code_family", "admit_year"
    ).agg(F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients_estimate"))


def compute_lab_quantiles(labs: DataFrame) -> DataFrame:
    """Estimate quantiles of each lab test's finite results, by site and overall (null site)."""
    estimates = F.percentile_approx(
        "result_num", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        labs.filter(F.col("lab_loinc").isNotNull() & is_finite("result_num"))
        .groupingSets([["lab_loinc", "site"], ["lab_loinc"]], "lab_loinc", "site")
        .agg(
            F.count("*").alias("results"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_codes(diagnosis: DataFrame, share_denominator: int) -> DataFrame:
    """Return the codes that account for at least ``1 / share_denominator`` of a site's rows.

    Map-side aggregation counts codes before the shuffle, so exact counts cost no more than a
    heavy-hitters sketch would.
    """
    counts = diagnosis.groupBy("site", "dx").agg(F.count("*").alias("rows_estimate"))
    site_totals = counts.groupBy("site").agg(F.sum("rows_estimate").alias("site_rows"))
    # At most share_denominator codes per site can meet the threshold, so join only that many.
    frequency_rank = F.row_number().over(
        Window.partitionBy("site").orderBy(F.desc("rows_estimate"), "dx")
    )
    return (
        counts.withColumn("place", frequency_rank)
        .filter(F.col("place") <= share_denominator)
        .join(site_totals, "site")
        .filter(F.col("rows_estimate") * share_denominator >= F.col("site_rows"))
        .drop("place")
    )
