"""Overlap weights (Li, Morgan and Zaslavsky, 2018) from a high-dimensional propensity model."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.values import fill_null
from cohortspark.stats.fit import warn_not_converged
from cohortspark.vocabulary import CATEGORY_COL

MAX_ITERATIONS = 2_000
TOLERANCE = 1e-14
ALL_FLAGS_SENTINEL = 2**31 - 1
ARMS = {"case": True, "control": False}


def overlap_weights(patients_df: DataFrame, l2_penalty: float) -> DataFrame:
    """Add ``propensity`` (probability of ``is_case``) and ``weight`` (that of the opposite arm).

    The logistic model has one coefficient per distinct value in ``flags``. It maximises the total
    log-likelihood minus ``l2_penalty`` times the sum of squared coefficients, excluding the
    intercept. Both columns are null if either arm is empty. ``patients_df`` is read several times.
    """
    num_patients, num_cases = patients_df.agg(
        F.count("*"), F.count_if("is_case")
    ).first()
    if not 0 < num_cases < num_patients:
        null_double = F.lit(None).cast("double")
        return patients_df.withColumns(
            {"propensity": null_double, "weight": null_double}
        )
    vectorizer = CountVectorizer(
        inputCol="flags", outputCol="features", vocabSize=ALL_FLAGS_SENTINEL
    )
    features_df = (
        vectorizer.fit(patients_df).transform(patients_df).withMetadata("features", {})
    )
    model = LogisticRegression(
        regParam=2 * l2_penalty / num_patients,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(features_df.withColumn("label", F.col("is_case").cast("double")))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        warn_not_converged("The propensity model", MAX_ITERATIONS)
    propensity = vector_to_array(F.col("probability"))[1]
    weight = F.when(F.col("is_case"), 1 - propensity).otherwise(propensity)
    return model.transform(features_df).select(
        *patients_df.columns, propensity.alias("propensity"), weight.alias("weight")
    )


def compute_covariate_balance(weighted_df: DataFrame) -> DataFrame:
    """Return each flag's prevalence by arm and standardised difference, unweighted and weighted."""
    flag_totals_df = (
        weighted_df.withColumn("predictor", F.explode("flags"))
        .groupBy("predictor")
        .agg(*_build_arm_aggregates())
    )
    arm_totals = weighted_df.agg(*_build_arm_aggregates()).first()
    balance_cols = {
        f"{arm}_{stage}": F.try_divide(
            f"{arm}_{measure}", F.lit(arm_totals[f"{arm}_{measure}"])
        )
        for stage, measure in (("before", "count"), ("after", "weight"))
        for arm in ARMS
    }
    unweighted_prevalences = [balance_cols[f"{arm}_before"] for arm in ARMS]
    pooled_std = F.sqrt(sum(p * (1 - p) for p in unweighted_prevalences) / 2)
    for stage in ("before", "after"):
        difference = balance_cols[f"case_{stage}"] - balance_cols[f"control_{stage}"]
        balance_cols[f"difference_{stage}"] = F.try_divide(difference, pooled_std)
    return flag_totals_df.select(
        "predictor", *(column.alias(name) for name, column in balance_cols.items())
    )


def compute_weighted_risks(
    first_occurrences_df: DataFrame, weighted_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Return each category's at-risk count and weighted risk by arm, and the risk ratio.

    Args:
        first_occurrences_df: First occurrences, with each patient's ``is_case`` and ``weight``.
    """
    arm_totals = weighted_df.agg(*_build_arm_aggregates()).first()
    is_incident = F.col("first_offset") >= 0
    category_totals_df = first_occurrences_df.groupBy(CATEGORY_COL).agg(
        *_build_arm_aggregates(~is_incident, "had_"),
        *_build_arm_aggregates(is_incident, "new_"),
    )
    at_risk_cols, risk_cols = {}, {}
    for arm in ARMS:
        at_risk_count = arm_totals[f"{arm}_count"] - fill_null(f"had_{arm}_count", 0)
        at_risk_weight = arm_totals[f"{arm}_weight"] - fill_null(
            f"had_{arm}_weight", 0.0
        )
        risk = F.try_divide(fill_null(f"new_{arm}_weight", 0.0), at_risk_weight)
        at_risk_cols[f"{arm}s_at_risk"], risk_cols[f"{arm}_risk"] = (
            at_risk_count,
            F.when(at_risk_count > 0, risk),
        )
    output_cols = (
        at_risk_cols | risk_cols | {"risk_ratio": F.try_divide(*risk_cols.values())}
    )
    joined_df = categories_df.join(category_totals_df, CATEGORY_COL, "left")
    return joined_df.select(
        CATEGORY_COL, *(column.alias(name) for name, column in output_cols.items())
    )


def _build_arm_aggregates(
    condition: Column | bool = True, prefix: str = ""
) -> list[Column]:
    """Build each arm's row count and total weight aggregates over rows matching ``condition``."""
    aggs = []
    for arm, is_case in ARMS.items():
        is_included = (F.col("is_case") == is_case) & condition
        total_weight = fill_null(F.sum(F.when(is_included, F.col("weight"))), 0.0)
        aggs.append(F.count_if(is_included).alias(f"{prefix}{arm}_count"))
        aggs.append(total_weight.alias(f"{prefix}{arm}_weight"))
    return aggs
