"""Longitudinal jobs covering follow-up, hospital stays, reinfections, labs and visits."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.operators import timelines
from cohortspark.operators.comorbidity import with_charlson
from cohortspark.operators.indications import is_infection
from cohortspark.plans.study import Study
from cohortspark.stats.survival import estimate_aalen_johansen
from cohortspark.vocabulary import (
    COVID_DX,
    INPATIENT_TYPES,
    LAB,
    OFFSET_COL,
    PATIENT_KEY,
)


def followup_time(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Compute each patient's days to a new condition, death or the end of observation.

    Cases with a late index date are censored before the horizon, which crude proportions ignore.
    """
    return Study(spark, data_dir, design).followup


def cumulative_incidence_curve(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Estimate the cumulative incidence of a new condition by comorbidity band.

    The Aalen-Johansen estimator treats death as a competing event. Treating it as censoring would
    overstate the risk in the highest comorbidity band.
    """
    study = Study(spark, data_dir, design)
    return estimate_aalen_johansen(
        with_charlson(study.followup, study.comorbidities), "cci_category"
    )


def hospital_stays(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Merge overlapping inpatient encounters into stays, with days from index and to readmission.

    A transfer is recorded as several encounters, which would otherwise look like readmissions. All
    patients are included; those outside the cohort have a null ``days_from_index``.
    """
    study = Study(spark, data_dir, design)
    inpatient_encounters = study.tables["encounter"].filter(
        F.col("enc_type").isin(*INPATIENT_TYPES)
    )
    return (
        timelines.merge_stays(inpatient_encounters)
        .join(study.index, PATIENT_KEY, "left")
        .withColumn(OFFSET_COL, F.datediff("stay_start", "index_date"))
        .select(
            PATIENT_KEY,
            "stay_start",
            "stay_end",
            "encounters",
            OFFSET_COL,
            "days_to_readmission",
        )
    )


def infection_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    episode_days: int = 90,
) -> DataFrame:
    """Split each patient's evidence of COVID-19 into a first infection and reinfections.

    An episode lasts ``episode_days`` from its first day, and the next indication after that starts
    a new one. Indications are not filtered to the study period.
    """
    indications = Study(spark, data_dir, design).indications([LAB, COVID_DX])
    return timelines.split_episodes(indications.filter(is_infection()), episode_days)


def lab_change_after_index(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Pair each patient's last lab value before infection with the first post-acute one.

    There is one row per patient and test that has both values, with the change between them.
    """
    study = Study(spark, data_dir, design)
    labs = study.until_end("lab_result_cm", "result_date")
    return timelines.compute_lab_changes(labs, study.index, design.window, study.heavy)


def utilization_around_index(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    period_days: int = 30,
    periods: int = 6,
) -> DataFrame:
    """Compare visits before and after infection between patients with and without long COVID.

    Period 0 starts on the index date. Rates are per 100 patients in the group, including those
    with no visits.
    """
    study = Study(spark, data_dir, design)
    min_admit_date = design.period.start - timedelta(days=period_days * periods)
    visits = study.until_end("encounter", "admit_date").filter(
        F.col("admit_date") >= min_admit_date
    )
    return timelines.compute_utilization(
        visits, study.outcomes, "pasc_yn", period_days, periods
    )
