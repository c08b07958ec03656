"""Incidence aggregations: at-risk counts, incident counts and onset timing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_WINDOW, OnsetWindow
from cohortspark.functions.bands import build_onset_bands
from cohortspark.functions.offsets import is_in_analysis_window, is_post_acute
from cohortspark.functions.values import fill_null
from cohortspark.operators.lookups import join_lookup
from cohortspark.runtime import create_local_dataframe
from cohortspark.vocabulary import CATEGORY_COL, OFFSET_COL, PATIENT_KEY

DEFINITION_FLAGS = ("by_status", "by_incidence", "by_broad_definition", "by_code")


def cohort_size_subquery(cohort: DataFrame) -> Column:
    """Return the cohort's row count as a scalar subquery."""
    return cohort.agg(F.count("*")).scalar()


def compute_category_incidence(
    first_occurrences: DataFrame, cohort: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute pre-existing, at-risk and incident patient counts and incidence per category."""
    # Onsets are integer days bounded by the horizon, so the exact median needs little memory.
    onset = F.when(F.col("first_offset") >= 0, F.col("first_offset"))
    counts = first_occurrences.groupBy(CATEGORY_COL).agg(
        F.count_if(F.col("first_offset") < 0).alias("preexisting"),
        F.count(onset).alias("incident"),
        F.median(onset).alias("median_onset_days"),
    )
    return (
        categories.join(counts, CATEGORY_COL, "left")
        .fillna(0, ["preexisting", "incident"])
        .withColumn("at_risk", cohort_size_subquery(cohort) - F.col("preexisting"))
        .withColumn("incidence", F.try_divide("incident", "at_risk"))
    )


def count_monthly_onsets(onsets: DataFrame, group_col: str) -> DataFrame:
    """Count onsets, patients, new patients and cumulative patients per group and month."""
    month_cols = ("year_incidence", "month_incidence")
    month_rank = F.row_number().over(
        Window.partitionBy(PATIENT_KEY, group_col).orderBy(*month_cols)
    )
    running_total = F.sum("new_patients").over(
        Window.partitionBy(group_col).orderBy(*month_cols)
    )
    return (
        onsets.groupBy(PATIENT_KEY, group_col, *month_cols)
        .count()
        .withColumn("is_first_month", month_rank == 1)
        .groupBy(group_col, *month_cols)
        .agg(
            F.sum("count").alias("conditions"),
            F.count("*").alias("patients"),
            F.count_if("is_first_month").alias("new_patients"),
        )
        .withColumn("cumulative_patients", running_total)
    )


def count_by_onset_interval(
    subphenotypes: DataFrame, window: OnsetWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count patients per subphenotype and onset interval, including empty intervals."""
    intervals = list(build_onset_bands(window).values())
    counts = [
        F.count_if(F.col("subphenotype_interval") == interval) for interval in intervals
    ]
    return (
        subphenotypes.groupBy("subphenotype_name")
        .agg(
            F.map_from_arrays(F.lit(intervals), F.array(*counts)).alias("by_interval"),
            F.count("*").alias("total"),
        )
        .select(
            "*", F.explode("by_interval").alias("subphenotype_interval", "patients")
        )
        .withColumn("patient_share", F.col("patients") / F.col("total"))
        .drop("by_interval", "total")
    )


def compute_window_sensitivity(
    aligned_events: DataFrame,
    blackout_start: int,
    blackout_ends: Sequence[int],
    horizons: Sequence[int],
) -> DataFrame:
    """Count incident patients per category for each combination of blackout end and horizon.

    Rows with a null category hold the overall counts. All combinations are computed in a single
    pass: pre-existing status does not depend on them, and the first diagnosis after each blackout
    end determines incidence for every horizon.
    """
    offset = F.col(OFFSET_COL)
    onset_cols = {end: f"after_{end}" for end in blackout_ends}
    onsets = (
        aligned_events.groupBy(PATIENT_KEY, CATEGORY_COL)
        .agg(
            F.min(offset).alias("earliest"),
            *(
                F.min(F.when(offset > end, offset)).alias(name)
                for end, name in onset_cols.items()
            ),
        )
        .filter(F.col("earliest") >= blackout_start)
        .filter(F.col(onset_cols[min(blackout_ends)]) <= max(horizons))
        .groupingSets(
            [[PATIENT_KEY, CATEGORY_COL], [PATIENT_KEY]], PATIENT_KEY, CATEGORY_COL
        )
        .agg(*(F.min(name).alias(name) for name in onset_cols.values()))
    )
    setting_counts = [
        F.struct(
            F.lit(end).alias("blackout_end"),
            F.lit(horizon).alias("horizon"),
            F.count_if(F.col(name) <= horizon).alias("patients"),
        )
        for end, name in onset_cols.items()
        for horizon in horizons
    ]
    return (
        onsets.groupBy(CATEGORY_COL)
        .agg(F.array(*setting_counts).alias("settings"))
        .select(CATEGORY_COL, F.inline("settings"))
        .filter(F.col("patients") > 0)
        .select("blackout_end", "horizon", CATEGORY_COL, "patients")
    )


def with_definition_flags(
    diagnosis: DataFrame,
    definition: DataFrame,
    explicit_codes: Sequence[str],
    index: DataFrame,
    window: OnsetWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Add the four long COVID definition flags to each index row in one pass over diagnoses.

    Args:
        definition: The full definition, with ``is_stringent`` marking the stringent subset.
        explicit_codes: Diagnosis codes for long COVID itself, represented internally by a null
            category.
    """
    definition_codes = definition.select(
        F.col("i10_code").alias("dx"), CATEGORY_COL, "is_stringent"
    )
    explicit_df = create_local_dataframe(
        diagnosis.sparkSession, zip(explicit_codes), "dx string"
    )
    codes = (
        definition_codes.dropna()
        .distinct()
        .unionByName(explicit_df, allowMissingColumns=True)
    )
    is_explicit = F.col(CATEGORY_COL).isNull()
    diagnosis_days = (
        join_lookup(diagnosis, codes, "dx")
        .groupBy(PATIENT_KEY, CATEGORY_COL, "admit_date")
        .agg(F.bool_or("is_stringent").alias("stringent"))
        .join(index.select(PATIENT_KEY, "index_date"), PATIENT_KEY)
        .withColumn(OFFSET_COL, F.datediff("admit_date", "index_date"))
    )

    def is_new_onset(condition: Column, count_edges: bool = False) -> Column:
        is_eligible = condition & is_in_analysis_window(
            OFFSET_COL, window, count_edges=count_edges
        )
        return F.min(F.when(is_eligible, F.col(OFFSET_COL))) > window.blackout_end

    patient_flags = (
        diagnosis_days.groupBy(PATIENT_KEY, CATEGORY_COL)
        .agg(
            is_new_onset(F.col("stringent"), count_edges=True).alias("by_status"),
            is_new_onset(F.col("stringent")).alias("by_incidence"),
            is_new_onset(~is_explicit).alias("by_broad_definition"),
            F.bool_or(is_explicit & is_post_acute(OFFSET_COL, window)).alias("by_code"),
        )
        .groupBy(PATIENT_KEY)
        .agg(*(F.bool_or(flag).alias(flag) for flag in DEFINITION_FLAGS))
    )
    return index.join(patient_flags, PATIENT_KEY, "left").fillna(
        False, list(DEFINITION_FLAGS)
    )


def compute_incidence_by_arm(
    first_occurrences: DataFrame,
    arms: DataFrame,
    category: str,
    categories: DataFrame | None = None,
) -> DataFrame:
    """Count at-risk and incident patients per category, separately for cases and controls.

    Args:
        first_occurrences: First occurrences for both arms, with ``is_case``.
        arms: One row per patient, with ``is_case``.
        categories: The categories to report, including any with no occurrences.
    """
    is_new = F.col("first_offset") >= 0
    is_case = F.col("is_case")
    arm_filters = {"cases": is_case, "controls": ~is_case}
    count_exprs = [
        F.count_if(in_arm & has_status).alias(f"{arm}_{status}")
        for arm, in_arm in arm_filters.items()
        for status, has_status in (("preexisting", ~is_new), ("incident", is_new))
    ]
    counts = first_occurrences.groupBy(category).agg(*count_exprs)
    if categories is not None:
        counts = categories.join(counts, category, "left")
    columns = []
    for arm, in_arm in arm_filters.items():
        at_risk = cohort_size_subquery(arms.filter(in_arm)) - fill_null(
            f"{arm}_preexisting", 0
        )
        incident = fill_null(f"{arm}_incident", 0)
        columns += [at_risk.alias(f"{arm}_at_risk"), incident.alias(f"{arm}_incident")]
    return counts.select(category, *columns)
