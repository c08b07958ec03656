"""Longitudinal operators for hospital stays, episodes, lab changes and healthcare utilization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_WINDOW, OnsetWindow
from cohortspark.functions.codes import care_setting
from cohortspark.functions.offsets import is_in_analysis_window, is_post_acute
from cohortspark.functions.values import is_finite, fill_null
from cohortspark.operators.onsets import (
    align_event_days_to_index,
    align_events_to_index,
    get_distinct_event_days,
)
from cohortspark.runtime import materialize
from cohortspark.vocabulary import OFFSET_COL, PATIENT_KEY


def merge_stays(encounters: DataFrame) -> DataFrame:
    """Merge each patient's directly or transitively overlapping encounters into stays.

    Versions of one encounter may have different admit dates, and may even fall in different stays.
    An encounter is counted once per stay, at the admission whose ``previous`` admission is null or
    precedes the stay. This allows encounters to be pre-aggregated by day, which keeps encounter
    IDs out of the per-patient window.
    """
    encounter_versions = (
        encounters.dropna(subset=[PATIENT_KEY, "admit_date"])
        .groupBy(PATIENT_KEY, "encounterid", "admit_date")
        .agg(F.max(F.greatest("admit_date", "discharge_date")).alias("end"))
    )
    encounter_window = Window.partitionBy(PATIENT_KEY, "encounterid").orderBy(
        "admit_date"
    )
    admissions = (
        encounter_versions.withColumn(
            "previous", F.lag("admit_date").over(encounter_window)
        )
        .groupBy(PATIENT_KEY, "admit_date", "previous")
        .agg(F.max("end").alias("end"), F.count("encounterid").alias("encounters"))
    )
    patient_window = Window.partitionBy(PATIENT_KEY).orderBy("admit_date")
    max_prior_end = F.max("end").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_stay_start = F.when(
        fill_null(F.col("admit_date") > max_prior_end, True), F.col("admit_date")
    )
    is_first_in_stay = fill_null(F.col("previous") < F.col("stay_start"), True)
    next_start = F.lead("stay_start").over(
        Window.partitionBy(PATIENT_KEY).orderBy("stay_start")
    )
    return (
        admissions.withColumn("opening_day", new_stay_start)
        .withColumn("stay_start", F.max("opening_day").over(patient_window))
        .groupBy(PATIENT_KEY, "stay_start")
        .agg(
            F.max("end").alias("stay_end"),
            F.sum(F.when(is_first_in_stay, F.col("encounters"))).alias("encounters"),
        )
        .withColumn("days_to_readmission", F.datediff(next_start, "stay_end"))
    )


def split_episodes(
    events: DataFrame, episode_days: int, date_col: str = "index_date"
) -> DataFrame:
    """Split each patient's event dates into episodes that last ``episode_days`` from their start.

    Each episode's start depends on the previous episode's start, which no window frame can express.
    Instead, each patient's sorted, distinct dates are reduced in one ``aggregate`` expression.
    """

    def make_episode(
        start_date: Column, last_date: Column, day_count: Column
    ) -> Column:
        return F.struct(
            start_date.alias("start_date"),
            last_date.alias("last_date"),
            day_count.alias("evidence_days"),
        )

    def make_state(closed: Column, current: Column) -> Column:
        return F.struct(closed.alias("closed"), current.alias("current"))

    def get_all_episodes(state: Column) -> Column:
        return F.array_append(state["closed"], state["current"])

    def update_state(state: Column, event_date: Column) -> Column:
        start_date = state["current"]["start_date"]
        day_count = state["current"]["evidence_days"]
        return F.when(
            F.datediff(event_date, start_date) <= episode_days,
            make_state(
                state["closed"], make_episode(start_date, event_date, day_count + 1)
            ),
        ).otherwise(
            make_state(
                get_all_episodes(state), make_episode(event_date, event_date, F.lit(1))
            )
        )

    initial_episode = make_episode(F.get("days", 0), F.get("days", 0), F.lit(0))
    initial_state = make_state(F.array_repeat(initial_episode, 0), initial_episode)
    episodes = F.aggregate("days", initial_state, update_state, get_all_episodes)
    return (
        get_distinct_event_days(events, day=date_col)
        .groupBy(PATIENT_KEY)
        .agg(F.sort_array(F.collect_list(date_col)).alias("days"))
        .select(PATIENT_KEY, F.posexplode(episodes).alias("position", "episode"))
        .select(PATIENT_KEY, (F.col("position") + 1).alias("episode_no"), "episode.*")
    )


def compute_lab_changes(
    labs: DataFrame,
    index: DataFrame,
    window: OnsetWindow = DEFAULT_WINDOW,
    skewed_keys: Sequence | None = None,
) -> DataFrame:
    """Compare the last pre-blackout value with the first post-acute value, per patient and test.

    Ties between results on the same day are broken by the largest value.
    """
    numeric_results = labs.filter(is_finite("result_num")).select(
        PATIENT_KEY,
        "lab_loinc",
        F.col("result_date").alias("day"),
        F.col("result_num").alias("value"),
    )
    baseline = F.when(
        F.col(OFFSET_COL) < window.blackout_start, F.struct("day", "value")
    )
    followup = F.when(
        is_post_acute(OFFSET_COL, window), F.struct(-F.col(OFFSET_COL), "value", "day")
    )
    return (
        align_events_to_index(
            numeric_results.dropna(), index, day="day", heavy=skewed_keys
        )
        .filter(is_in_analysis_window(OFFSET_COL, window))
        .groupBy(PATIENT_KEY, "lab_loinc")
        .agg(F.max(baseline).alias("baseline"), F.max(followup).alias("followup"))
        .dropna(subset=["baseline", "followup"])
        .select(
            PATIENT_KEY,
            "lab_loinc",
            F.col("baseline.day").alias("baseline_date"),
            F.col("baseline.value").alias("baseline_value"),
            F.col("followup.day").alias("followup_date"),
            F.col("followup.value").alias("followup_value"),
            (F.col("followup.value") - F.col("baseline.value")).alias("value_change"),
        )
    )


def compute_utilization(
    encounters: DataFrame,
    cohort: DataFrame,
    group_col: str,
    period_days: int,
    num_periods: int,
) -> DataFrame:
    """Count visit days by group, care setting and period, for ``num_periods`` each side of index.

    Args:
        cohort: One row per patient, with ``index_date`` and the column named by ``group_col``.
    """
    cohort = materialize(cohort.select(PATIENT_KEY, "index_date", group_col))
    period_no = F.floor(F.col(OFFSET_COL) / period_days).cast("int")
    encounters_with_setting = encounters.withColumn("care_setting", care_setting())
    visits = align_event_days_to_index(
        encounters_with_setting, cohort, "care_setting", carry=[group_col]
    )
    group_sizes = cohort.groupBy(group_col).agg(F.count("*").alias("group_size"))
    return (
        visits.withColumn("period_no", period_no)
        .filter(F.col("period_no").between(-num_periods, num_periods - 1))
        .groupBy(PATIENT_KEY, group_col, "period_no", "care_setting")
        .count()
        .groupBy(group_col, "period_no", "care_setting")
        .agg(F.sum("count").alias("visit_days"), F.count("*").alias("patients"))
        .join(group_sizes, group_col)
        .withColumn(
            "visit_days_per_100", 100 * F.col("visit_days") / F.col("group_size")
        )
        .drop("group_size")
    )


def with_observation_metrics(
    patients: DataFrame,
    encounters: DataFrame,
    index: DataFrame,
    window: OnsetWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Add each patient's lookback length and visit-day counts before and after the blackout."""
    offset = F.col(OFFSET_COL)
    visit_metrics = (
        align_event_days_to_index(encounters, index)
        .filter(is_in_analysis_window(offset, window))
        .groupBy(PATIENT_KEY)
        .agg(
            F.greatest(-F.min(offset), F.lit(0)).alias("lookback_days"),
            F.count_if(offset < 0).alias("baseline_visits"),
            F.count_if(offset > 0).alias("followup_visits"),
        )
    )
    metric_cols = ["lookback_days", "baseline_visits", "followup_visits"]
    return patients.join(visit_metrics, PATIENT_KEY, "left").fillna(0, metric_cols)


def match_tests_to_treatments(
    tests: DataFrame, treatments: DataFrame, max_days: int
) -> DataFrame:
    """Join each test date to the same patient's treatment dates 0 to ``max_days`` days later.

    Both inputs have ``index_date``. Each treatment is exploded into one row per candidate test
    date, which turns the range join into an equi-join and partitions a patient's rows by date.
    """
    delay = F.explode(F.sequence(F.lit(0), F.lit(max_days)))
    candidates = (
        get_distinct_event_days(treatments, day="index_date")
        .select(
            PATIENT_KEY,
            F.col("index_date").alias("treatment_date"),
            delay.alias("days_to_treatment"),
        )
        .withColumn("test_date", F.date_sub("treatment_date", "days_to_treatment"))
    )
    test_days = get_distinct_event_days(tests, day="index_date").withColumnRenamed(
        "index_date", "test_date"
    )
    return candidates.join(test_days, [PATIENT_KEY, "test_date"])
