"""Jobs that summarise the cohort's new conditions and run sensitivity analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.operators import incidence
from cohortspark.operators.cooccurrence import compute_category_pairs
from cohortspark.operators.lookups import with_organ_system
from cohortspark.operators.onsets import primary_subphenotype
from cohortspark.plans.study import Study
from cohortspark.sources.code_lists import load_definition
from cohortspark.vocabulary import CATEGORY_COL, CODED_PASC, PATIENT_KEY


def incidence_by_category(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Report patients at risk, incident cases and median time to onset for each category.

    Patients diagnosed in the category before the blackout are not at risk. Categories with no
    incident cases are included.
    """
    study = Study(spark, data_dir, design)
    counts_df = incidence.compute_category_incidence(
        study.first_occurrences, study.index, study.categories
    )
    metric_cols = (
        "preexisting",
        "at_risk",
        "incident",
        "incidence",
        "median_onset_days",
    )
    labelled_df = with_organ_system(counts_df, study.tables["system_crosswalk"])
    return labelled_df.select(CATEGORY_COL, "organ_system", "color", *metric_cols)


def incidence_period(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Count new conditions and distinct patients by calendar year and month of onset."""
    conditions_df = Study(spark, data_dir, design).new_conditions
    by_month = conditions_df.groupBy("year_incidence", "month_incidence")
    return by_month.agg(
        F.count("*").alias("conditions"),
        F.count_distinct(PATIENT_KEY).alias("patients"),
    )


def monthly_incidence_by_system(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Count new conditions by organ system and month, with a cumulative patient count.

    A patient counts as new in the month of their first onset in that system. Categories missing
    from the crosswalk are grouped under a null organ system.
    """
    study = Study(spark, data_dir, design)
    labelled_df = with_organ_system(
        study.new_conditions, study.tables["system_crosswalk"]
    )
    return incidence.count_monthly_onsets(labelled_df, "organ_system")


def subphenotype_onset_table(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Tabulate patients by primary subphenotype and onset interval, labelled for charts.

    Every subphenotype has a row for each interval, and its shares sum to 1.
    """
    study = Study(spark, data_dir, design)
    subphenotypes_df = primary_subphenotype(study.matrix_cells, window=design.window)
    counts_df = incidence.count_by_onset_interval(subphenotypes_df, design.window)
    labelled_df = with_organ_system(
        counts_df, study.tables["system_crosswalk"], "subphenotype_name"
    )
    key_cols = ("subphenotype_name", "subphenotype_interval")
    return labelled_df.select(
        *key_cols, "organ_system", "color", "patients", "patient_share"
    )


def blackout_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    blackout_ends: Sequence[int] = (14, 30, 60, 90),
    horizons: Sequence[int] = (180, 365),
) -> DataFrame:
    """Count new conditions for each combination of blackout end and follow-up horizon.

    Each combination has one row per category, plus a null-category row counting patients with any
    new condition.
    """
    outcome_days_df = Study(spark, data_dir, design).outcome_days
    return incidence.compute_window_sensitivity(
        outcome_days_df, design.window.blackout_start, blackout_ends, horizons
    )


def outcome_definition_agreement(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Count each site's patients by which of four long-COVID definitions they meet.

    The flags indicate the matrix status, a new condition, a new condition under the full
    definition rather than its stringent subset, and a long-COVID code after the blackout.
    """
    study = Study(spark, data_dir, design)
    definition = load_definition(study.tables["pasc_definition"], stringent_only=False)
    pasc_codes = design.diagnosis_code_sets[CODED_PASC]
    flags_df = incidence.with_definition_flags(
        study.history, definition, pasc_codes, study.index, design.window
    )
    return flags_df.groupBy("site", *incidence.DEFINITION_FLAGS).agg(
        F.count("*").alias("patients")
    )


def condition_cooccurrence(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Compute co-occurrence and onset order for pairs of new conditions.

    ``jaccard`` is the share of patients with either condition who have both, and ``lift`` is the
    ratio of the observed overlap to that expected by chance. For same-day onsets, neither
    condition counts as first.
    """
    study = Study(spark, data_dir, design)
    return compute_category_pairs(study.new_conditions, study.index)
