"""Long-COVID risk features, using only data available by the end of the acute period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_WINDOW, OnsetWindow
from cohortspark.functions.values import fill_null
from cohortspark.learning.classifier import with_features
from cohortspark.operators.demographics import TRAIT_COLUMNS
from cohortspark.operators.onsets import align_event_days_to_index
from cohortspark.vocabulary import CATEGORY_COL, OFFSET_COL, PATIENT_KEY

RECENT_DAYS = 365
NUM_HASH_FEATURES = 2048

COUNT_COLUMNS = (
    "cci_score",
    "earlier_days",
    "recent_days",
    "acute_days",
    "preexisting",
    "acute_onsets",
)
FLAG_COLUMNS = ("hospitalized", "treated", "vaccinated")


def summarize_early_history(
    diagnosis_df: DataFrame,
    outcome_days_df: DataFrame,
    index_df: DataFrame,
    window: OnsetWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Count each patient's diagnosis days and outcome categories before and during the blackout.

    Records dated after the blackout period are excluded.

    Args:
        outcome_days_df: Diagnosis days by category, aligned to the index date.
    """
    offset = F.col(OFFSET_COL)
    is_within_cutoff = offset <= window.blackout_end
    is_acute = offset >= window.blackout_start
    day_counts_df = (
        align_event_days_to_index(diagnosis_df, index_df)
        .filter(is_within_cutoff)
        .groupBy(PATIENT_KEY)
        .agg(
            F.count_if(offset < -RECENT_DAYS).alias("earlier_days"),
            F.count_if((offset >= -RECENT_DAYS) & ~is_acute).alias("recent_days"),
            F.count_if(is_acute).alias("acute_days"),
        )
    )
    condition_counts_df = (
        outcome_days_df.filter(is_within_cutoff)
        .groupBy(PATIENT_KEY, CATEGORY_COL)
        .agg(F.min(offset).alias(OFFSET_COL))
        .groupBy(PATIENT_KEY)
        .agg(
            F.count_if(~is_acute).alias("preexisting"),
            F.count_if(is_acute).alias("acute_onsets"),
        )
    )
    return day_counts_df.join(condition_counts_df, PATIENT_KEY, "left")


def risk_features(covariates_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add ``features`` to the study covariates. Missing demographics form their own category."""
    log_counts = {f"log_{name}": log_count(name) for name in COUNT_COLUMNS}
    patients_df = covariates_df.join(history_df, PATIENT_KEY, "left").withColumns(
        {**log_counts, "traits": categorical_tokens(*TRAIT_COLUMNS)}
    )
    features_df = with_features(
        patients_df, [*log_counts, *FLAG_COLUMNS], "traits", NUM_HASH_FEATURES
    )
    return features_df.select(*covariates_df.columns, "features")


def log_count(col_name: str) -> Column:
    """Log-transform a count to dampen outliers such as catch-all patient IDs. Null becomes 0."""
    return F.log1p(F.greatest(col_name, F.lit(0)))


def categorical_tokens(*col_names: str) -> Column:
    """Return an array with one ``name=value`` token per column."""
    return F.array(
        *(F.concat(F.lit(f"{name}="), fill_null(name, "?")) for name in col_names)
    )
