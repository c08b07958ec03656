"""Data quality checks for site deliveries."""

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.codes import is_dotted_code
from cohortspark.functions.dates import strict_date, utc_date
from cohortspark.functions.demographics import RACE_ETHNICITY_ISSUE, race_ethnicity
from cohortspark.functions.values import fill_null
from cohortspark.operators.demographics import recode_demographics
from cohortspark.operators.skew import heavy_keys
from cohortspark.runtime import union_all
from cohortspark.vocabulary import SITE_PATIENT_KEYS

PLACEHOLDER_DATE = date(1900, 1, 1)
LATE_AFTER_DAYS = 30
# At about 100 bytes per patient, this keeps each task's join hash table to about 50 MB.
PATIENTS_PER_TASK = 500_000


def rejection_reason() -> Column:
    """Return the first validation failure for a diagnosis row, or null if the row is valid."""
    admit_date = F.col("admit_date")
    is_implausible = (admit_date <= PLACEHOLDER_DATE) | (
        admit_date > utc_date("loaded_at")
    )
    return (
        F.when(F.col("patid").isNull(), "no_patient")
        .when(admit_date.isNull(), "no_date")
        .when(is_implausible, "implausible_date")
        .when(fill_null("dx", "") == "", "no_code")
        .when(~is_dotted_code("dx"), "malformed_code")
    )


def count_delivery_delays(events: DataFrame, day: Column) -> DataFrame:
    """Count rows with plausible dates by site and ``delay``, the days from event to delivery."""
    delay = F.datediff(utc_date("loaded_at"), day)
    valid_events = events.filter((day > PLACEHOLDER_DATE) & (delay >= 0))
    return valid_events.groupBy("site", delay.alias("delay")).count()


def compute_delay_percentiles(
    delays: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the 50th, 90th and 99th percentiles of delivery delay, in days, for each group."""
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = delays.withColumns(
        {
            "so_far": F.sum("count").over(group_window.orderBy("delay")),
            "total": F.sum("count").over(group_window),
        }
    )
    percentile_conditions = {
        percentile: 100 * F.col("so_far") >= percentile * F.col("total")
        for percentile in (50, 90, 99)
    }
    return cumulative_counts.groupBy(*group_cols).agg(
        F.max("total").alias("row_count"),
        *(
            F.min(F.when(condition, F.col("delay"))).alias(f"days_to_{percentile}")
            for percentile, condition in percentile_conditions.items()
        ),
    )


def count_check_failures(
    df: DataFrame,
    failure_conditions: Mapping[str, Column],
    weight: Column | None = None,
) -> DataFrame:
    """Count checked and failed rows per site and check; a row fails when the condition is true.

    Args:
        weight: The number of source rows each row represents, for pre-aggregated input.
    """
    weight = F.lit(1) if weight is None else weight
    failure_counts = [
        F.sum(F.when(condition, weight).otherwise(0))
        for condition in failure_conditions.values()
    ]
    return (
        df.groupBy("site")
        .agg(
            F.sum(weight).alias("rows_checked"),
            F.map_from_arrays(
                F.lit(list(failure_conditions)), F.array(*failure_counts)
            ).alias("failed"),
        )
        .select(
            "site",
            "rows_checked",
            F.explode("failed").alias("check_name", "rows_failed"),
        )
        .select("site", "check_name", "rows_checked", "rows_failed")
    )


def check_diagnosis_dates(
    diagnosis: DataFrame, demographic: DataFrame, death: DataFrame
) -> DataFrame:
    """Count diagnoses that have no known patient, fall before birth or after death, or arrive late.

    Uses a shuffle hash join with patients on the build side, so diagnoses are shuffled only once.
    The hash table cannot spill, so the partition count is raised when the session's setting would
    put too many patients in each task.
    """
    patient_dates = (
        demographic.select(
            *SITE_PATIENT_KEYS, "birth_date", F.lit(True).alias("is_known")
        )
        .unionByName(
            death.select(*SITE_PATIENT_KEYS, "death_date"), allowMissingColumns=True
        )
        .groupBy(SITE_PATIENT_KEYS)
        .agg(
            F.bool_or("is_known").alias("is_known"),
            F.min("birth_date").alias("born"),
            F.max("death_date").alias("died"),
        )
    )
    num_partitions = math.ceil(
        (demographic.count() + death.count()) / PATIENTS_PER_TASK
    )
    if num_partitions > int(
        patient_dates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        patient_dates = patient_dates.repartition(num_partitions, *SITE_PATIENT_KEYS)
    is_late = F.datediff(utc_date("loaded_at"), "admit_date") > LATE_AFTER_DAYS
    diagnosis_counts = _preaggregate_skewed_patients(
        diagnosis.select(*SITE_PATIENT_KEYS, "admit_date", is_late.alias("is_late"))
    )
    failure_conditions = {
        "dx_no_patient": F.col("is_known").isNull(),
        "dx_before_birth": F.col("admit_date") < F.col("born"),
        "dx_after_death": F.col("admit_date") > F.col("died"),
        "dx_late": F.col("is_late"),
    }
    joined = diagnosis_counts.join(
        patient_dates.hint("shuffle_hash"), SITE_PATIENT_KEYS, "left"
    )
    return count_check_failures(joined, failure_conditions, F.col("count"))


def check_diagnosis_visits(diagnosis: DataFrame, encounter: DataFrame) -> DataFrame:
    """Count diagnoses with no matching encounter from the same site."""
    encounter_keys = ["site", "encounterid"]
    encounter_refs = diagnosis.select(
        *encounter_keys, F.lit(True).alias("is_diagnosis")
    ).unionByName(
        encounter.select(*encounter_keys, F.lit(False).alias("is_diagnosis")).dropna()
    )
    encounter_summary = encounter_refs.groupBy(encounter_keys).agg(
        F.count_if("is_diagnosis").alias("diagnoses"),
        F.bool_and("is_diagnosis").alias("is_undelivered"),
    )
    failure_conditions = {"dx_no_encounter": F.col("is_undelivered")}
    return count_check_failures(
        encounter_summary.filter(F.col("diagnoses") > 0),
        failure_conditions,
        F.col("diagnoses"),
    )


def build_delivery_scorecard(
    *,
    diagnosis: DataFrame,
    demographic: DataFrame,
    encounter: DataFrame,
    prescribing: DataFrame,
    death: DataFrame,
) -> DataFrame:
    """Run all data quality checks and return one row per site and check."""
    is_discharge_before_admit = F.col("discharge_date") < F.col("admit_date")
    has_invalid_start_date = (
        F.col("rx_start_date").isNotNull() & strict_date("rx_start_date").isNull()
    )
    has_race_ethnicity_issue = race_ethnicity() == RACE_ETHNICITY_ISSUE
    return union_all(
        [
            check_diagnosis_dates(diagnosis, demographic, death),
            check_diagnosis_visits(diagnosis, encounter),
            count_check_failures(
                encounter, {"discharge_before_admit": is_discharge_before_admit}
            ),
            count_check_failures(prescribing, {"rx_bad_date": has_invalid_start_date}),
            count_check_failures(
                recode_demographics(demographic),
                {"race_ethnicity_issue": has_race_ethnicity_issue},
            ),
        ]
    )


def _preaggregate_skewed_patients(df: DataFrame) -> DataFrame:
    """Collapse duplicate rows of skewed patients into a ``count``; other rows get a count of 1.

    The aggregation costs an extra shuffle, so it is only worthwhile for patients with enough rows
    to overload a task.
    """
    key_hash = F.xxhash64(*SITE_PATIENT_KEYS)
    is_skewed = key_hash.isin(heavy_keys(df.select(key_hash.alias("digest")), "digest"))
    preaggregated = df.filter(is_skewed).groupBy(df.columns).count()
    return (
        df.filter(~is_skewed).withColumn("count", F.lit(1)).unionByName(preaggregated)
    )
