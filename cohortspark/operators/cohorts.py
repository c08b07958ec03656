"""Cohort selection from indications, and index event selection per patient.

All criteria of a case definition are evaluated in a single aggregation by patient.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.design import CASE_DEFINITION, SURVEILLANCE_PERIOD, Criterion, Period
from cohortspark.functions.values import any_of, fill_null
from cohortspark.operators.indications import is_negative_lab, filter_to_period
from cohortspark.operators.ordering import get_first_row_per_key, build_sort_struct
from cohortspark.operators.skew import salted_join
from cohortspark.vocabulary import PATIENT_KEY, PAXLOVID

# Break ties between same-day indications on these columns to keep results deterministic.
TIE_BREAKERS = ("index_type", "index_result", "enc_type", "site")


def flag_criteria_met(
    indications: DataFrame,
    criteria: Sequence[Criterion] = CASE_DEFINITION,
    patient: str = PATIENT_KEY,
) -> DataFrame:
    """Return patients who meet at least one criterion, with a flag column named after each."""
    matched_df = indications.filter(
        F.col(patient).isNotNull() & any_of(map(_matches_criterion, criteria))
    )
    flags_df = matched_df.groupBy(patient).agg(
        *(_is_criterion_met(c).alias(c.name) for c in criteria)
    )
    return flags_df.filter(any_of(F.col(c.name) for c in criteria))


def select_cohort(
    indications: DataFrame, *criteria: Criterion, patient: str = PATIENT_KEY
) -> DataFrame:
    """Return the distinct patients who meet any of the criteria."""
    return flag_criteria_met(indications, criteria, patient).select(patient)


def filter_to_cohort(
    df: DataFrame,
    cohort: DataFrame,
    patient: str = PATIENT_KEY,
    heavy: Sequence | None = None,
) -> DataFrame:
    """Keep the rows of patients in ``cohort``, preserving duplicates."""
    cohort_keys = cohort.select(patient).distinct()
    return salted_join(df, cohort_keys, patient, "left_semi", heavy).select(df.columns)


def index_candidates(
    indications: DataFrame,
    cohort: DataFrame,
    patient: str = PATIENT_KEY,
    heavy: Sequence | None = None,
) -> DataFrame:
    """Return the cohort's indications that are eligible as index events."""
    return filter_to_cohort(
        indications.filter(_is_index_eligible()), cohort, patient, heavy
    )


def get_first_event(
    events: DataFrame,
    period: Period = SURVEILLANCE_PERIOD,
    *,
    day: str = "index_date",
    patient: str = PATIENT_KEY,
) -> DataFrame:
    """Return each patient's earliest row in the period, with all columns."""
    tie_breakers = [name for name in TIE_BREAKERS if name in events.columns]
    return get_first_row_per_key(
        filter_to_period(events, period, day=day, patient=patient),
        [patient],
        [day, *tie_breakers],
    )


def index_events(
    indications: DataFrame,
    period: Period,
    criteria: Sequence[Criterion] = CASE_DEFINITION,
    patient: str = PATIENT_KEY,
) -> DataFrame:
    """Return the first eligible indication per patient meeting the case definition in the period.

    This may differ from the indication that qualified the patient. Equivalent to chaining
    ``select_cohort``, ``index_candidates`` and ``get_first_event``, but uses a single shuffle
    and constant state per patient, so it also runs as a streaming aggregation.
    """
    is_eligible = _is_index_eligible()
    relevant_df = filter_to_period(indications, period, patient=patient).filter(
        any_of([is_eligible, *map(_matches_criterion, criteria)])
    )
    sort_cols = ["index_date", *TIE_BREAKERS]
    payload_cols = [
        name for name in indications.columns if name not in (patient, *sort_cols)
    ]
    return (
        relevant_df.groupBy(patient)
        .agg(
            any_of(map(_is_criterion_met, criteria)).alias("qualifies"),
            F.min(
                F.when(is_eligible, build_sort_struct(sort_cols, payload_cols))
            ).alias("first"),
        )
        .filter(F.col("qualifies") & F.col("first").isNotNull())
        .select(patient, "first.*")
        .select(indications.columns)
    )


def _is_index_eligible() -> Column:
    return ~(F.col("index_type").eqNullSafe(PAXLOVID) | is_negative_lab())


def _matches_criterion(criterion: Criterion) -> Column:
    condition = F.col("index_type") == criterion.kind
    if criterion.result is not None:
        condition &= F.col("index_result") == criterion.result
    if criterion.enc_types is not None:
        condition &= F.col("enc_type").isin(list(criterion.enc_types))
    return condition


def _is_criterion_met(criterion: Criterion) -> Column:
    """Build a non-null boolean aggregate, avoiding the extra shuffle of a distinct count."""
    if criterion.min_days == 1:
        return fill_null(F.bool_or(_matches_criterion(criterion)), False)
    match_date = F.when(_matches_criterion(criterion), F.col("index_date"))
    if criterion.min_days == 2:
        return fill_null(F.min(match_date) < F.max(match_date), False)
    return F.size(F.collect_set(match_date)) >= criterion.min_days
