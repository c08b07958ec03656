"""Reproducible random sampling of patients."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.ordering import with_random_row_number
from cohortspark.vocabulary import PATIENT_KEY


def stratified_sample(
    patients: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` patients from each stratum and add sampling weights.

    The result depends only on the seed and the stratum's membership. For a given seed, a smaller
    sample is a prefix of any larger one.
    """
    if sample_size < 1:
        raise ValueError("A sample needs at least one patient per stratum")
    ranked = with_random_row_number(patients.select(*strata, PATIENT_KEY), strata, seed)
    return ranked.filter(F.col("position") <= sample_size).select(
        *strata,
        F.col("position").cast("int").alias("draw_no"),
        PATIENT_KEY,
        F.col("group_size").alias("stratum_size"),
        (F.col("group_size") / F.least("group_size", F.lit(sample_size))).alias(
            "sampling_weight"
        ),
    )
