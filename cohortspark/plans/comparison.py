"""Jobs that compare the COVID-19 cohort with control cohorts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.functions.codes import code_family
from cohortspark.operators import comparators, onsets
from cohortspark.operators.incidence import compute_incidence_by_arm
from cohortspark.operators.lookups import (
    join_code_descriptions,
    filter_by_codes,
    tag_categories,
)
from cohortspark.plans.study import Study
from cohortspark.runtime import materialize, resolve_output_folder
from cohortspark.sources.files import save_table
from cohortspark.stats import association, overlap
from cohortspark.vocabulary import CATEGORY_COL, COVID_DX, LAB, OFFSET_COL, PATIENT_KEY


def negative_test_controls(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Select the patients who tested negative and never had any evidence of COVID-19.

    Their care-seeking behaviour is similar to that of the cases. The index date is their first
    negative test in the study period.
    """
    return Study(spark, data_dir, design).controls


def ari_comparator_cohort(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Select the patients with a respiratory infection not associated with COVID-19.

    They provide a baseline for outcomes after any respiratory infection. An infection is eligible
    if no COVID-19 diagnosis or positive test precedes it or follows within the horizon; the first
    eligible infection is the index event.
    """
    study = Study(spark, data_dir, design)
    ari_mapping = study.tables["ari_mapping"]
    infections = filter_by_codes(
        study.tables["diagnosis"], "dx", ari_mapping.select("concept_code")
    )
    cohort = comparators.select_respiratory_comparators(
        infections,
        study.indications([LAB, COVID_DX]),
        design.period,
        design.window.horizon,
    )
    labeled_cohort = join_code_descriptions(cohort, ari_mapping)
    return labeled_cohort.select(
        PATIENT_KEY, "index_date", "dx", "concept_name", "eligible_days"
    )


def matched_controls(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    seed: int = 0,
) -> DataFrame:
    """Match each case to a test-negative control on site, sex, age band and index month.

    Matching is without replacement. Once a stratum has no controls left, its unmatched cases are
    kept with a null control.
    """
    study = Study(spark, data_dir, design)
    arms = study.describe(study.arms())
    arms_with_month = arms.withColumn("index_month", F.trunc("index_date", "month"))
    strata = ["site", "sex", "age_as_of_index_group", "index_month"]
    return comparators.match_one_to_one(arms_with_month, strata, seed)


def matched_pair_odds(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    seed: int = 0,
) -> DataFrame:
    """Compute matched-pair odds ratios for new conditions, controlling for the matched covariates."""
    study = Study(spark, data_dir, design)
    pair_members = comparators.unpivot_matched_pairs(
        matched_controls(spark, data_dir, design=design, seed=seed)
    )
    diagnoses = tag_categories(study.history, study.definition)
    carry_cols = ["case_id", "is_case"]
    event_days = onsets.align_event_days_to_index(
        diagnoses, pair_members, CATEGORY_COL, carry=carry_cols
    )
    first_occurrences = onsets.first_occurrences(
        event_days, CATEGORY_COL, design.window, carry=carry_cols
    )
    return association.compute_paired_odds_ratios(
        first_occurrences, "case_id", CATEGORY_COL
    )


def excess_incidence(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Compare each outcome category's incidence between cases and test-negative controls.

    These conditions also occur without COVID-19; the risk ratio and its 95% confidence interval
    measure the increase over that background incidence.
    """
    study = Study(spark, data_dir, design)
    arms = materialize(study.arms())
    diagnoses = tag_categories(study.history, study.definition)
    event_days = onsets.align_event_days_to_index(
        diagnoses, arms, CATEGORY_COL, carry=["is_case"]
    )
    first_occurrences = onsets.first_occurrences(
        event_days, CATEGORY_COL, design.window, carry=["is_case"]
    )
    counts = compute_incidence_by_arm(
        first_occurrences, arms, CATEGORY_COL, study.categories
    )
    return association.with_confidence_limits(association.with_risk_ratio(counts))


def code_wide_scan(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Screen every code family for excess incidence, to find gaps in the outcome definition.

    A family is a code's first three characters. A family that has a high risk ratio and is not
    ``in_definition`` is a candidate for inclusion.
    """
    study = Study(spark, data_dir, design)
    arms = materialize(study.arms())
    diagnoses = study.history.select(
        PATIENT_KEY, "admit_date", code_family("dx").alias("code_family")
    )
    aligned = onsets.align_events_to_index(
        diagnoses.dropna(), arms, carry=["is_case"], heavy=study.heavy
    )
    first_occurrences = onsets.first_occurrences(
        aligned, "code_family", design.window, carry=["is_case"]
    )
    counts = compute_incidence_by_arm(first_occurrences, arms, "code_family")
    definition_families = study.definition.select(
        code_family("i10_code").alias("code_family"), F.lit(True).alias("in_definition")
    )
    return (
        association.with_risk_ratio(counts)
        .filter(F.greatest("cases_incident", "controls_incident") > 0)
        .join(definition_families.distinct(), "code_family", "left")
        .fillna(False, ["in_definition"])
    )


def history_balanced_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    penalty: float = 5.0,
    folder: str | None = None,
) -> DataFrame:
    """Compare each category's risk between cases and controls using overlap weighting.

    The weights balance site, sex, age band, index month and every code family diagnosed before the
    blackout. They are saved as ``overlap_weights``, and covariate balance before and after
    weighting is saved as ``history_balance``. Patients without demographics are excluded.
    """
    folder = resolve_output_folder(spark, folder)
    study = Study(spark, data_dir, design)
    patients = materialize(_with_history_flags(study))
    weighted_patients = materialize(overlap.overlap_weights(patients, penalty))
    save_table(
        overlap.compute_covariate_balance(weighted_patients), folder, "history_balance"
    )
    weights = save_table(weighted_patients.drop("flags"), folder, "overlap_weights")
    diagnoses = tag_categories(study.history, study.definition)
    carry_cols = ["is_case", "weight"]
    event_days = onsets.align_event_days_to_index(
        diagnoses, weights, CATEGORY_COL, carry=carry_cols
    )
    first_occurrences = onsets.first_occurrences(
        event_days, CATEGORY_COL, design.window, carry=carry_cols
    )
    return overlap.compute_weighted_risks(first_occurrences, weights, study.categories)


def _with_history_flags(study: Study) -> DataFrame:
    """Return cases and controls with ``flags`` encoding their covariates and prior code families."""
    month = F.concat_ws("-", F.year("index_date"), F.month("index_date"))
    patients = study.describe(study.arms()).withColumn("index_month", month)
    # A null value yields just the column name, which acts as a missing-value indicator.
    covariate_cols = ("site", "sex", "age_as_of_index_group", "index_month")
    flags = F.array(*(F.concat_ws("=", F.lit(name), name) for name in covariate_cols))
    arms = materialize(
        patients.select(PATIENT_KEY, "index_date", "is_case", flags.alias("flags"))
    )
    diagnoses = study.history.select(
        PATIENT_KEY, "admit_date", code_family("dx").alias("family")
    ).dropna()
    first_diagnoses = diagnoses.groupBy(PATIENT_KEY, "family").agg(
        F.min("admit_date").alias("admit_date")
    )
    prior_families = (
        onsets.align_event_days_to_index(first_diagnoses, arms, "family")
        .filter(F.col(OFFSET_COL) < study.design.window.blackout_start)
        .groupBy(PATIENT_KEY)
        .agg(F.collect_list(F.concat(F.lit("family="), "family")).alias("families"))
    )
    all_flags = F.coalesce(F.concat("flags", "families"), "flags")
    return (
        arms.join(prior_families, PATIENT_KEY, "left")
        .withColumn("flags", all_flags)
        .drop("families")
    )
