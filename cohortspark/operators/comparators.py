"""Comparator cohorts for COVID-19 patients, and one-to-one case-control matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.design import Period
from cohortspark.functions.dates import in_period
from cohortspark.operators.indications import (
    is_infection,
    is_negative_lab,
    filter_to_period,
)
from cohortspark.operators.ordering import with_random_row_number
from cohortspark.vocabulary import PATIENT_KEY


def select_negative_test_controls(indications: DataFrame, period: Period) -> DataFrame:
    """Return patients with a negative test in the period and no other kind of indication ever."""
    test_date = F.when(
        is_negative_lab() & in_period("index_date", period), F.col("index_date")
    )
    return (
        indications.dropna(subset=PATIENT_KEY)
        .groupBy(PATIENT_KEY)
        .agg(
            F.min("site").alias("site"),
            F.min(test_date).alias("index_date"),
            F.count_distinct(test_date).alias("test_days"),
            F.bool_and(is_negative_lab()).alias("always_negative"),
        )
        .filter(F.col("always_negative") & (F.col("test_days") > 0))
        .drop("always_negative")
    )


def select_respiratory_comparators(
    infections: DataFrame, indications: DataFrame, period: Period, covid_free_days: int
) -> DataFrame:
    """Return each patient's first respiratory infection with no COVID-19 before or shortly after.

    Args:
        infections: Diagnoses of acute respiratory infections.
        covid_free_days: Number of days after an infection with no COVID-19 indication allowed.
    """
    first_covid_df = (
        indications.filter(is_infection())
        .groupBy(PATIENT_KEY)
        .agg(F.min("index_date").alias("first_sign"))
    )
    is_covid_free = F.col("first_sign").isNull() | (
        F.datediff("first_sign", "admit_date") > covid_free_days
    )
    return (
        filter_to_period(infections, period, day="admit_date")
        .groupBy(PATIENT_KEY, "admit_date")
        .agg(F.min("dx").alias("dx"))
        .join(first_covid_df, PATIENT_KEY, "left")
        .filter(is_covid_free)
        .groupBy(PATIENT_KEY)
        .agg(
            F.min("admit_date").alias("index_date"),
            F.min_by("dx", "admit_date").alias("dx"),
            F.count("*").alias("eligible_days"),
        )
    )


def study_arms(cases: DataFrame, controls: DataFrame) -> DataFrame:
    """Union cases and controls into one index table with an ``is_case`` flag."""
    columns = (PATIENT_KEY, "site", "index_date")
    return cases.select(*columns, F.lit(True).alias("is_case")).unionByName(
        controls.select(*columns, F.lit(False).alias("is_case"))
    )


def match_one_to_one(arms: DataFrame, strata: Sequence[str], seed: int) -> DataFrame:
    """Match each case to a control in its stratum, without replacement.

    Cases and controls get random row numbers within each stratum and are paired by row number.
    This avoids pairwise comparisons and distributes large strata across tasks. Cases left over
    once a stratum runs out of controls get a null control.
    """
    candidates = arms.select(PATIENT_KEY, "index_date", "is_case", *strata)
    patient_struct = F.struct(F.col(PATIENT_KEY).alias("id"), "index_date")
    return (
        with_random_row_number(candidates, [*strata, "is_case"], seed)
        .groupBy(*strata, "position")
        .agg(
            F.max(F.when(F.col("is_case"), patient_struct)).alias("case"),
            F.max(F.when(~F.col("is_case"), patient_struct)).alias("control"),
        )
        .dropna(subset="case")
        .select(
            F.col("case.id").alias("case_id"),
            F.col("case.index_date").alias("case_index_date"),
            F.col("control.id").alias("control_id"),
            F.col("control.index_date").alias("control_index_date"),
        )
    )


def unpivot_matched_pairs(matches: DataFrame) -> DataFrame:
    """Unpivot complete pairs into an index table with ``is_case`` and the pair's ``case_id``."""
    members = (
        F.struct(
            F.col(f"{role}_id").alias(PATIENT_KEY),
            F.col(f"{role}_index_date").alias("index_date"),
            F.lit(role == "case").alias("is_case"),
        )
        for role in ("case", "control")
    )
    return matches.dropna(subset="control_id").select(
        "case_id", F.inline(F.array(*members))
    )
