"""Charlson comorbidity index (CCI) as of the index date."""

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.bands import charlson_age_points, charlson_band
from cohortspark.functions.codes import dotted_prefix
from cohortspark.functions.dates import age_years
from cohortspark.functions.values import fill_null, quoted, sum_columns
from cohortspark.operators.lookups import match_prefixes
from cohortspark.operators.matrices import to_wide
from cohortspark.operators.onsets import REVERSED_OFFSET_COL
from cohortspark.vocabulary import PATIENT_KEY


class DataQualityWarning(UserWarning):
    """Warning for a non-fatal data quality issue that needs review."""


def comorbidities(
    diagnosis: DataFrame,
    mapping: DataFrame,
    index_df: DataFrame | None = None,
    *,
    by: Sequence[str] = (),
    patient: str = PATIENT_KEY,
) -> DataFrame:
    """Return one row per patient and ``category`` diagnosed by the index date, with its ``score``.

    If ``index_df`` is omitted, ``diagnosis`` must have an ``index_to_admit`` column. Otherwise,
    diagnoses are aggregated to the earliest date per category before the join, so each patient
    contributes at most one row per category.
    """
    keys = [patient, *by, "category", "score"]
    if index_df is None:
        if REVERSED_OFFSET_COL not in diagnosis.columns:
            raise ValueError(f"Give an index table or an {REVERSED_OFFSET_COL} column")
        history_df = (
            diagnosis.filter(F.col(REVERSED_OFFSET_COL) >= 0)
            .select(patient, "dx")
            .dropna()
        )
        return match_prefixes(history_df, mapping, by).select(keys).distinct()
    return (
        match_prefixes(diagnosis.select(patient, "dx", "admit_date"), mapping, by)
        .groupBy(keys)
        .agg(F.min("admit_date").alias("first_date"))
        .join(index_df.select(patient, "index_date"), patient)
        .filter(F.col("first_date") <= F.col("index_date"))
        .select(keys)
    )


def compute_charlson_scores(
    conditions: DataFrame, patient: str = PATIENT_KEY
) -> DataFrame:
    """Compute ``categories``, the CCI score and its band for each patient with a comorbidity."""
    return (
        conditions.groupBy(patient)
        .agg(
            F.array_join(F.sort_array(F.collect_list("category")), "|").alias(
                "categories"
            ),
            F.sum("score").cast("int").alias("cci_score"),
        )
        .withColumn("cci_category", charlson_band("cci_score"))
    )


def with_charlson(
    patients: DataFrame, conditions: DataFrame, patient: str = PATIENT_KEY
) -> DataFrame:
    """Add ``cci_score`` and ``cci_category``. Patients without comorbidities score 0."""
    scores = compute_charlson_scores(conditions, patient).select(patient, "cci_score")
    return (
        patients.join(scores, patient, "left")
        .withColumn("cci_score", fill_null("cci_score", 0))
        .withColumn("cci_category", charlson_band("cci_score"))
    )


def build_weight_matrix(
    conditions: DataFrame, categories: Sequence[str], patient: str = PATIENT_KEY
) -> DataFrame:
    """Pivot to one weight column per category (0 if absent), then add the score and its band."""
    matrix = to_wide(
        conditions, "score", categories, category="category", patient=patient
    )
    weights = {
        name: fill_null(quoted(name), 0) for name in matrix.columns if name != patient
    }
    return matrix.withColumns(
        {**weights, "cci_score": sum_columns(weights.values())}
    ).withColumn("cci_category", charlson_band("cci_score"))


def add_age_points(scored_df: DataFrame) -> DataFrame:
    """Add the age-adjusted score. Requires ``cci_score``, ``birth_date`` and ``index_date``."""
    return (
        scored_df.withColumn(
            "age_score", charlson_age_points(age_years("birth_date", "index_date"))
        )
        .withColumn("cci_score_age_based", F.col("cci_score") + F.col("age_score"))
        .withColumn("cci_category_age_based", charlson_band("cci_score_age_based"))
    )


def warn_on_missing_ages(age_adjusted_df: DataFrame) -> None:
    """Warn if ``add_age_points`` has marked any patient's age as missing."""
    missing_count = age_adjusted_df.filter(F.col("age_score") < 0).count()
    if missing_count:
        message = (
            f"{missing_count} patients have no birth date and so a negative age_score"
        )
        warnings.warn(message, DataQualityWarning, stacklevel=2)


def repair_prefixes(mapping: DataFrame) -> DataFrame:
    """Rebuild ``dx_clean`` from the undotted ``dx``, which is unaffected by spreadsheet errors."""
    return mapping.withColumn("dx_clean", dotted_prefix("dx"))


def prefix_repairs(mapping: DataFrame) -> DataFrame:
    """Return the mapping rows that ``repair_prefixes`` changes, with the old and new prefixes."""
    return mapping.withColumn("dx_repaired", dotted_prefix("dx")).filter(
        ~F.col("dx_repaired").eqNullSafe(F.col("dx_clean"))
    )
