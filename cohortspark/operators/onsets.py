"""New-onset detection: find each event category's first occurrence relative to the index date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_WINDOW, OnsetWindow
from cohortspark.functions.bands import onset_interval
from cohortspark.functions.offsets import NEW, is_in_analysis_window, onset_status
from cohortspark.functions.values import fill_null
from cohortspark.operators.lookups import tag_categories
from cohortspark.operators.skew import salted_join
from cohortspark.vocabulary import CATEGORY_COL, OFFSET_COL, PATIENT_KEY

REVERSED_OFFSET_COL = "index_to_admit"


def align_events_to_index(
    events: DataFrame,
    index: DataFrame,
    *,
    carry: Sequence[str] = (),
    day: str = "admit_date",
    patient: str = PATIENT_KEY,
    heavy: Sequence | None = None,
) -> DataFrame:
    """Inner-join events to the index table, adding ``index_date`` and ``days_from_index``.

    ``carry`` lists additional index columns to pass through, here and in the functions below.
    Passing the skewed patient keys as ``heavy`` avoids the scan needed to detect them.
    """
    joined = salted_join(
        events, index.select(patient, "index_date", *carry), patient, heavy=heavy
    )
    return joined.withColumn(OFFSET_COL, F.datediff(day, "index_date"))


def get_distinct_event_days(
    events: DataFrame,
    *group_cols: str,
    day: str = "admit_date",
    patient: str = PATIENT_KEY,
) -> DataFrame:
    """Return distinct combinations of patient, ``group_cols`` and day, dropping any with nulls."""
    return events.select(patient, *group_cols, day).dropna().distinct()


def align_event_days_to_index(
    events: DataFrame,
    index: DataFrame,
    *group_cols: str,
    carry: Sequence[str] = (),
    day: str = "admit_date",
    patient: str = PATIENT_KEY,
) -> DataFrame:
    """Inner-join distinct event days to the index, adding ``index_date`` and ``days_from_index``.

    Deduplication shuffles by day as well as by patient. It also limits join skew: even a
    catch-all patient ID contributes only a few rows per calendar day, provided that
    ``group_cols`` have low cardinality.
    """
    event_days = get_distinct_event_days(events, *group_cols, day=day, patient=patient)
    joined = event_days.join(index.select(patient, "index_date", *carry), patient)
    return joined.withColumn(OFFSET_COL, F.datediff(day, "index_date"))


def with_days_from_index(events: DataFrame, patient: str = PATIENT_KEY) -> DataFrame:
    """Derive ``days_from_index`` from ``index_to_admit``, dropping rows with a null patient key."""
    return events.dropna(subset=patient).withColumn(
        OFFSET_COL, -F.col(REVERSED_OFFSET_COL).cast("int")
    )


def first_occurrences(
    aligned_events: DataFrame,
    category: str = CATEGORY_COL,
    window: OnsetWindow = DEFAULT_WINDOW,
    *,
    count_edges: bool = False,
    carry: Sequence[str] = (),
    day: str = "admit_date",
    patient: str = PATIENT_KEY,
) -> DataFrame:
    """Compute ``first_offset`` and ``first_date`` per patient and category, outside the blackout.

    The input must include negative offsets, because they mark a category as pre-existing.
    Filtering them out upstream would misclassify every chronic condition as new.
    """
    return (
        aligned_events.filter(
            is_in_analysis_window(OFFSET_COL, window, count_edges=count_edges)
        )
        .groupBy(patient, category, *carry)
        .agg(F.min(OFFSET_COL).alias("first_offset"), F.min(day).alias("first_date"))
    )


def get_new_onsets(first_occurrences_df: DataFrame) -> DataFrame:
    """Return post-index first occurrences, with ``days_incidence`` and ``date_incidence``."""
    return first_occurrences_df.filter(F.col("first_offset") >= 0).withColumnsRenamed(
        {"first_offset": "days_incidence", "first_date": "date_incidence"}
    )


def with_onset_month(onsets: DataFrame) -> DataFrame:
    """Add the calendar year and month of ``date_incidence``."""
    return onsets.withColumns(
        {
            "year_incidence": F.year("date_incidence"),
            "month_incidence": F.month("date_incidence"),
        }
    )


def compute_condition_persistence(
    aligned_events: DataFrame, min_gap_days: int, window: OnsetWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count each new condition's diagnosis days up to the horizon and flag whether it recurred.

    A code recorded only once may be a rule-out diagnosis, so ``is_confirmed`` requires another
    diagnosis at least ``min_gap_days`` after onset.

    Args:
        aligned_events: One row per patient, category and day; see ``align_event_days_to_index``.
    """
    return (
        aligned_events.filter(is_in_analysis_window(OFFSET_COL, window))
        .groupBy(PATIENT_KEY, CATEGORY_COL)
        .agg(
            F.min(OFFSET_COL).alias("days_incidence"),
            F.max(OFFSET_COL).alias("days_last_seen"),
            F.count("*").alias("diagnosis_days"),
            (F.max(OFFSET_COL) - F.min(OFFSET_COL) >= min_gap_days).alias(
                "is_confirmed"
            ),
        )
        .filter(F.col("days_incidence") >= 0)
    )


def incident_conditions(
    diagnosis: DataFrame,
    definition: DataFrame,
    index: DataFrame | None = None,
    *,
    category: str = CATEGORY_COL,
    window: OnsetWindow = DEFAULT_WINDOW,
    patient: str = PATIENT_KEY,
) -> DataFrame:
    """Return the categories in ``definition`` that each patient first developed after the blackout.

    Offsets come either from ``index`` or from an ``index_to_admit`` column in ``diagnosis``.

    Raises:
        ValueError: If both offset sources are provided, or neither is.
    """
    if (index is None) != (REVERSED_OFFSET_COL in diagnosis.columns):
        raise ValueError(
            f"Give exactly one of an index table and an {REVERSED_OFFSET_COL} column"
        )
    tagged = tag_categories(diagnosis, definition, category)
    if index is None:
        aligned_events = with_days_from_index(tagged, patient)
    else:
        aligned_events = align_event_days_to_index(
            tagged, index, category, patient=patient
        )
    first_occurrences_df = first_occurrences(
        aligned_events, category, window, patient=patient
    )
    return with_onset_month(get_new_onsets(first_occurrences_df))


def primary_subphenotype(
    first_occurrences_df: DataFrame,
    category: str = CATEGORY_COL,
    patient: str = PATIENT_KEY,
    window: OnsetWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Return the earliest new category for each patient who has one, breaking ties by name."""
    return _summarize_onsets(first_occurrences_df, category, window, patient).drop(
        "has_new"
    )


def with_patient_outcomes(
    index: DataFrame,
    first_occurrences_df: DataFrame,
    *,
    category: str = CATEGORY_COL,
    window: OnsetWindow = DEFAULT_WINDOW,
    patient: str = PATIENT_KEY,
) -> DataFrame:
    """Add ``pasc_yn`` and the primary subphenotype to every row of the index.

    The two can disagree: an onset on the last day of the blackout assigns a subphenotype, but
    only a later onset sets ``pasc_yn``.
    """
    summary = _summarize_onsets(first_occurrences_df, category, window, patient)
    return index.join(summary, patient, "left").select(
        *index.columns,
        fill_null("has_new", False).cast("int").alias("pasc_yn"),
        "subphenotype_name",
        "subphenotype_days",
        "subphenotype_interval",
    )


def _summarize_onsets(
    first_occurrences_df: DataFrame, category: str, window: OnsetWindow, patient: str
) -> DataFrame:
    onset = F.struct(F.col("first_offset").alias("days"), F.col(category).alias("name"))
    return (
        first_occurrences_df.filter(F.col("first_offset") >= 0)
        .groupBy(patient)
        .agg(
            F.min(onset).alias("earliest"),
            F.bool_or(onset_status("first_offset", window) == NEW).alias("has_new"),
        )
        .select(
            patient,
            "has_new",
            F.col("earliest.name").alias("subphenotype_name"),
            F.col("earliest.days").alias("subphenotype_days"),
            onset_interval("earliest.days", window).alias("subphenotype_interval"),
        )
    )
