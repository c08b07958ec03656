"""Positive-unlabeled learning to identify likely long-COVID patients who lack the diagnosis code.

Only some true cases receive the explicit code. If they are selected largely at random, a model
that predicts *being coded* ranks patients like one that predicts *being ill* (Elkan and Noto,
"Learning classifiers from only positive and unlabeled data", 2008).
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_WINDOW, OnsetWindow
from cohortspark.functions.codes import FAMILY_LENGTH, care_setting, code_family
from cohortspark.functions.offsets import is_in_analysis_window
from cohortspark.learning.classifier import with_features
from cohortspark.learning.risk import log_count, categorical_tokens
from cohortspark.operators.indications import prescription_date
from cohortspark.operators.onsets import (
    align_event_days_to_index,
    align_events_to_index,
    first_occurrences,
)
from cohortspark.operators.ordering import with_row_number
from cohortspark.vocabulary import OFFSET_COL, PATIENT_KEY

NUM_HASH_FEATURES = 2**14
COUNT_COLUMNS = (
    "new_families",
    "new_drug_classes",
    "old_items",
    "visits_before",
    "visits_after",
    "admissions",
)


def post_acute_features(
    patients_df: DataFrame,
    diagnosis_df: DataFrame,
    prescribing_df: DataFrame,
    encounter_df: DataFrame,
    label_codes: Sequence[str],
    window: OnsetWindow = DEFAULT_WINDOW,
    skewed_keys: Sequence | None = None,
) -> DataFrame:
    """Add ``features`` from new code families and drug classes, care utilization, sex and age band.

    Args:
        patients_df: The index table, with ``sex`` and ``age_as_of_index_group``.
        label_codes: Codes that define the label. Their families are excluded, regardless of case
            or formatting, to prevent label leakage.
    """
    leakage_pattern = "|".join(re.escape(code[:FAMILY_LENGTH]) for code in label_codes)
    families_df = diagnosis_df.filter(
        ~F.col("dx").rlike(f"(?i){leakage_pattern}")
    ).select(
        PATIENT_KEY,
        F.concat(F.lit("dx:"), code_family("dx")).alias("item"),
        F.col("admit_date").alias("day"),
    )
    drug_classes_df = prescribing_df.select(
        PATIENT_KEY,
        F.concat(F.lit("rx:"), "atc_code").alias("item"),
        prescription_date().alias("day"),
    )
    events_df = families_df.unionByName(drug_classes_df).dropna()
    aligned_df = align_events_to_index(
        events_df, patients_df, day="day", heavy=skewed_keys
    )
    item = F.col("item")
    is_new = F.col("first_offset") >= 0
    items_df = (
        first_occurrences(aligned_df, "item", window, day="day")
        .groupBy(PATIENT_KEY)
        .agg(
            F.collect_list(F.when(is_new, item)).alias("new_items"),
            F.count_if(is_new & item.startswith("dx:")).alias("new_families"),
            F.count_if(is_new & item.startswith("rx:")).alias("new_drug_classes"),
            F.count_if(~is_new).alias("old_items"),
        )
    )
    is_post_index = F.col(OFFSET_COL) > 0
    visits_df = (
        align_event_days_to_index(
            encounter_df.withColumn("setting", care_setting()), patients_df, "setting"
        )
        .filter(
            is_in_analysis_window(OFFSET_COL, window)
            & (F.col(OFFSET_COL) >= -window.horizon)
        )
        .groupBy(PATIENT_KEY)
        .agg(
            F.count_if(~is_post_index).alias("visits_before"),
            F.count_if(is_post_index).alias("visits_after"),
            F.count_if(is_post_index & (F.col("setting") == "inpatient")).alias(
                "admissions"
            ),
        )
    )
    demographic_tokens = categorical_tokens("sex", "age_as_of_index_group")
    tokens = F.coalesce(F.concat(demographic_tokens, "new_items"), demographic_tokens)
    enriched_df = (
        patients_df.join(items_df, PATIENT_KEY, "left")
        .join(visits_df, PATIENT_KEY, "left")
        .withColumns(
            {"tokens": tokens, **{name: log_count(name) for name in COUNT_COLUMNS}}
        )
    )
    features_df = with_features(enriched_df, COUNT_COLUMNS, "tokens", NUM_HASH_FEATURES)
    return features_df.select(*patients_df.columns, "features")


def rank_uncoded(scored_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Rank uncoded patients by descending ``score``.

    ``likely_pasc`` flags patients who score at or above the median of ``benchmark_df``, which
    should contain coded patients held out from training.
    """
    median_score = benchmark_df.agg(F.percentile_approx("score", 0.5)).scalar()
    ranked_df = with_row_number(
        scored_df.filter(F.col("is_coded") == 0), [F.desc("score"), PATIENT_KEY]
    )
    return ranked_df.select(
        F.col("position").alias("rank"),
        PATIENT_KEY,
        "site",
        "index_date",
        "score",
        F.coalesce(F.col("score") >= median_score, F.lit(False)).alias("likely_pasc"),
    )
