"""Unpenalised logistic regression and propensity score weighting."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.values import sum_columns
from cohortspark.runtime import materialize
from cohortspark.stats.fit import FitResult, warn_not_converged

# Under separation, at least one coefficient diverges and the fit never converges.
MAX_ITERATIONS = 30
TOLERANCE = 1e-9


def fit_logistic(
    patients_df: DataFrame, outcome: str, predictors: Sequence[str]
) -> FitResult:
    """Fit a logistic regression with an intercept by maximum likelihood. Inputs must be non-null.

    Patients are first grouped by outcome and predictor values, so the iterations read only the
    aggregated counts.
    """
    model_cols = [
        F.col(name).cast("double").alias(name) for name in (outcome, *predictors)
    ]
    pattern_counts_df = materialize(patients_df.groupBy(model_cols).count())
    design_cols = [F.lit(1.0), *map(F.col, predictors)]
    totals = pattern_counts_df.agg(
        F.sum("count").alias("patients"),
        F.sum(F.col("count") * F.col(outcome).cast("int")).alias("events"),
        F.array(
            *(F.sum(left * right) for left in design_cols for right in design_cols)
        ).alias("products"),
    ).first()
    empty_fit = FitResult(
        ["intercept", *predictors], totals.patients or 0, totals.events or 0
    )
    if not 0 < empty_fit.events < empty_fit.patients:
        return empty_fit
    if np.linalg.matrix_rank(np.reshape(totals.products, (len(design_cols), -1))) < len(
        design_cols
    ):
        return empty_fit
    assembler = VectorAssembler(inputCols=list(predictors), outputCol="features")
    model = GeneralizedLinearRegression(
        family="binomial",
        labelCol=outcome,
        weightCol="count",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(assembler.transform(pattern_counts_df))
    if model.summary.numIterations >= MAX_ITERATIONS:
        warn_not_converged(
            "The logistic regression, which gives no estimates,", MAX_ITERATIONS
        )
        return empty_fit
    # Spark lists the intercept's standard error last.
    std_errors = np.roll(model.summary.coefficientStandardErrors, 1)
    coefficients = np.array([model.intercept, *model.coefficients])
    return FitResult(
        empty_fit.terms, totals.patients, totals.events, coefficients, std_errors
    )


def predicted_probability(fit: FitResult) -> Column:
    """Return the probability predicted from a row's predictors, or null without coefficients."""
    if fit.coefficients is None:
        return F.lit(None).cast("double")
    intercept, *slopes = fit.coefficients.tolist()
    linear_terms = (
        slope * F.col(name).cast("double")
        for slope, name in zip(slopes, fit.terms[1:], strict=True)
    )
    return 1 / (1 + F.exp(-(intercept + sum_columns(linear_terms))))


def with_propensity_weights(
    patients_df: DataFrame, treatment_col: str, predictors: Sequence[str]
) -> DataFrame:
    """Add the treatment ``propensity`` score and the stabilised inverse-probability ``weight``."""
    fit = fit_logistic(patients_df, treatment_col, predictors)
    treated_fraction = F.lit(fit.events / max(fit.patients, 1))
    propensity = F.col("propensity")
    weight = F.when(
        F.col(treatment_col), F.try_divide(treated_fraction, propensity)
    ).otherwise(F.try_divide(1 - treated_fraction, 1 - propensity))
    scored_df = patients_df.withColumn("propensity", predicted_probability(fit))
    return scored_df.withColumn("weight", weight)


def covariate_balance(
    weighted_df: DataFrame, treatment_col: str, covariates: Sequence[str]
) -> DataFrame:
    """Return each covariate's arm means and standardised difference, before and after weighting."""
    covariate_cols = [F.col(name).cast("double") for name in covariates]
    value, moment_aggs = F.col("value"), []
    for arm, in_arm in (
        ("treated", F.col(treatment_col)),
        ("untreated", ~F.col(treatment_col)),
    ):
        weight = F.when(in_arm, F.col("weight"))
        moment_aggs += [
            F.avg(F.when(in_arm, value)).alias(f"{arm}_before"),
            F.try_divide(F.sum(weight * value), F.sum(weight)).alias(f"{arm}_after"),
            F.variance(F.when(in_arm, value)).alias(f"{arm}_variance"),
        ]
    pooled_std = F.sqrt((F.col("treated_variance") + F.col("untreated_variance")) / 2)
    std_differences = {
        f"difference_{stage}": F.try_divide(
            F.col(f"treated_{stage}") - F.col(f"untreated_{stage}"), pooled_std
        )
        for stage in ("before", "after")
    }
    return (
        weighted_df.select(treatment_col, "weight", *covariate_cols)
        .unpivot([treatment_col, "weight"], list(covariates), "covariate", "value")
        .groupBy("covariate")
        .agg(*moment_aggs)
        .withColumns(std_differences)
        .drop("treated_variance", "untreated_variance")
    )
