"""Time to the first incident condition, with death as a competing event."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.operators.onsets import align_event_days_to_index
from cohortspark.vocabulary import OFFSET_COL, PATIENT_KEY

ONSET = "pasc"
DEATH = "death"
CENSORED = "censored"


def followup(
    index_df: DataFrame,
    onsets_df: DataFrame,
    death_df: DataFrame,
    horizon_days: int,
    study_end_date: date,
) -> DataFrame:
    """Compute each patient's ``followup_days`` until onset, death or censoring.

    ``end_reason`` records whichever came first, with same-day ties broken in that order. Deaths
    dated before the index date are invalid and are ignored.
    """
    first_onsets_df = onsets_df.groupBy(PATIENT_KEY).agg(
        F.min("days_incidence").alias("onset_day")
    )
    death_days_df = (
        align_event_days_to_index(death_df, index_df, day="death_date")
        .filter(F.col(OFFSET_COL) >= 0)
        .groupBy(PATIENT_KEY)
        .agg(F.min(OFFSET_COL).alias("death_day"))
    )
    censoring_day = F.least(
        F.lit(horizon_days), F.datediff(F.lit(study_end_date), "index_date")
    )
    followup_days = F.least("onset_day", "death_day", censoring_day)
    end_reason = F.when(F.col("onset_day") == followup_days, ONSET).when(
        F.col("death_day") == followup_days, DEATH
    )
    return (
        index_df.join(first_onsets_df, PATIENT_KEY, "left")
        .join(death_days_df, PATIENT_KEY, "left")
        .select(
            PATIENT_KEY,
            "index_date",
            followup_days.alias("followup_days"),
            end_reason.otherwise(CENSORED).alias("end_reason"),
        )
    )


def estimate_aalen_johansen(followup_df: DataFrame, group_col: str) -> DataFrame:
    """Return the life table and cumulative incidence per group and event or censoring day."""
    day_window = Window.partitionBy(group_col).orderBy("followup_days")
    at_risk_window = day_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    end_reasons = {"onsets": ONSET, "deaths": DEATH, "censored": CENSORED}
    hazard = (F.col("onsets") + F.col("deaths")) / F.col("at_risk")
    incidence_increment = (
        F.col("onsets")
        / F.col("at_risk")
        * F.lag("event_free", 1, 1.0).over(day_window)
    )
    return (
        followup_df.groupBy(group_col, "followup_days")
        .agg(
            F.count("*").alias("ending"),
            *(
                F.count_if(F.col("end_reason") == reason).alias(name)
                for name, reason in end_reasons.items()
            ),
        )
        .withColumn("at_risk", F.sum("ending").over(at_risk_window))
        .withColumn("event_free", F.product(1 - hazard).over(day_window))
        .withColumn("step", incidence_increment)
        .withColumn("cumulative_incidence", F.sum("step").over(day_window))
        .select(
            group_col,
            "followup_days",
            "at_risk",
            *end_reasons,
            "event_free",
            "cumulative_incidence",
        )
    )
