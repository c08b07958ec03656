"""Jobs that estimate risk factors, weights and uncertainty."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.functions.values import fill_null
from cohortspark.operators.demographics import clean
from cohortspark.plans.study import EXPOSURES, Study
from cohortspark.runtime import materialize, resolve_output_folder
from cohortspark.sources.files import save_table
from cohortspark.stats import association, logistic, raking
from cohortspark.stats.bootstrap import bootstrap_means
from cohortspark.stats.cox import fit_cox
from cohortspark.stats.survival import ONSET
from cohortspark.vocabulary import PATIENT_KEY

RISK_FACTORS = ("female", "age_decades", "cci_score", *EXPOSURES)
TREATMENT_PREDICTORS = ("age_as_of_index", "cci_score", "vaccinated", "female")

# Ages above this come from placeholder birth dates.
MAX_AGE = 110
ADULT_AGE = 18
PAXLOVID_AVAILABLE_DATE = date(2022, 1, 1)


def site_standardized_rates(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Compare long-COVID rates across sites, standardised for age, sex and comorbidity.

    ``expected`` applies the pooled rates to the site's own patients. A ``standardized_ratio``
    above 1 means the site has more long COVID than its case mix predicts.
    """
    patients_df = Study(spark, data_dir, design).covariates(flags=())
    strata = ["sex", "age_as_of_index_group", "cci_category"]
    return association.compute_standardized_rates(patients_df, "site", strata)


def stratified_odds_ratios(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Estimate stratified long-COVID odds ratios for hospitalisation, treatment and vaccination.

    The Mantel-Haenszel odds ratio pools strata of site, age group, comorbidity category and
    quarter. Its difference from the crude odds ratio indicates confounding by those variables.
    """
    patients_df = Study(spark, data_dir, design).covariates()
    with_quarter_df = patients_df.withColumn(
        "index_quarter", F.trunc("index_date", "quarter")
    )
    strata = ["site", "age_as_of_index_group", "cci_category", "index_quarter"]
    return association.compute_mantel_haenszel(with_quarter_df, EXPOSURES, strata)


def adjusted_odds_ratios(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Estimate mutually adjusted odds ratios for long COVID among patients with full follow-up.

    A single logistic regression includes all risk factors. ``std_error`` is the standard error of
    the coefficient. Both estimates are null if they are not identifiable from the data.
    """
    index_date_cutoff = design.period.end - timedelta(days=design.window.horizon)
    patients_df = _prepare_model_inputs(Study(spark, data_dir, design).covariates())
    full_followup_df = patients_df.filter(F.col("index_date") <= index_date_cutoff)
    return logistic.fit_logistic(full_followup_df, "pasc_yn", RISK_FACTORS).table(
        spark, "odds_ratio"
    )


def onset_hazard_ratios(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Estimate hazard ratios for the first new condition, using Cox regression stratified by site.

    Unlike the odds ratios, this can use patients with short follow-up. ``std_error`` is the
    standard error of the coefficient. Both estimates are null if they are not identifiable.
    """
    study = Study(spark, data_dir, design)
    followup_df = study.followup.select(
        PATIENT_KEY, "followup_days", (F.col("end_reason") == ONSET).alias("has_onset")
    )
    patients_df = _prepare_model_inputs(study.covariates(outcome=False)).join(
        followup_df, PATIENT_KEY
    )
    fit = fit_cox(patients_df, "followup_days", "has_onset", RISK_FACTORS, ["site"])
    return fit.table(spark, "hazard_ratio").withColumn(
        "onsets", F.lit(fit.events).cast("bigint")
    )


def treatment_propensity_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    folder: str | None = None,
) -> DataFrame:
    """Compute treatment propensity weights for adults infected once Paxlovid was available.

    The balance between treated and untreated patients, before and after weighting, is saved as
    ``covariate_balance``.
    """
    covariates_df = Study(spark, data_dir, design).covariates(
        ["treated", "vaccinated"], outcome=False
    )
    eligible_df = materialize(
        _prepare_model_inputs(covariates_df)
        .filter(F.col("index_date") >= PAXLOVID_AVAILABLE_DATE)
        .filter(F.col("age_as_of_index") >= ADULT_AGE)
        .select(PATIENT_KEY, "treated", *TREATMENT_PREDICTORS)
    )
    weighted_df = logistic.with_propensity_weights(
        eligible_df, "treated", TREATMENT_PREDICTORS
    )
    balance_df = logistic.covariate_balance(
        weighted_df, "treated", TREATMENT_PREDICTORS
    )
    save_table(balance_df, resolve_output_folder(spark, folder), "covariate_balance")
    return weighted_df.select(PATIENT_KEY, "treated", "propensity", "weight")


def raking_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    sweeps: int = 25,
) -> DataFrame:
    """Weight the cohort to match the marginal distributions of site, sex and race in all patients.

    Testing is not random, so the weights make results representative of the sites' full patient
    population. They sum to the population size.
    """
    study = Study(spark, data_dir, design)
    margin_cols = ["site", "sex", "race_ethnicity"]
    population_df = (
        clean(study.current_demographics, design.today)
        .join(study.index.select(PATIENT_KEY, "index_date"), PATIENT_KEY, "left")
        .select(
            PATIENT_KEY,
            *margin_cols,
            F.col("index_date").isNotNull().alias("in_cohort"),
        )
    )
    return raking.compute_raking_weights(
        population_df, "in_cohort", margin_cols, sweeps
    ).select(PATIENT_KEY, "weight")


def bootstrap_condition_burden(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    resamples: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a confidence interval for each site's mean number of new conditions per patient.

    Most patients have none and a few have many, so a normal approximation is unreliable at small
    sites.
    """
    study = Study(spark, data_dir, design)
    counts_df = study.index.join(
        study.new_conditions.groupBy(PATIENT_KEY).count(), PATIENT_KEY, "left"
    )
    burden_df = counts_df.select("site", fill_null("count", 0).alias("burden"))
    intervals_df = bootstrap_means(burden_df, "site", "burden", resamples, seed)
    return intervals_df.withColumnRenamed("mean", "mean_burden")


def _prepare_model_inputs(covariates_df: DataFrame) -> DataFrame:
    """Filter to patients with a plausible age and add ``female`` and ``age_decades`` columns."""
    age = F.col("age_as_of_index")
    return covariates_df.filter(age.between(0, MAX_AGE)).withColumns(
        {"female": F.col("sex").eqNullSafe("Female"), "age_decades": age / 10}
    )
