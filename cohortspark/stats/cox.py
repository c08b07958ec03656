"""Stratified Cox regression with Breslow's method for ties, which Spark ML does not provide."""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.values import sum_columns
from cohortspark.runtime import materialize
from cohortspark.stats.fit import FitResult, warn_not_converged

MAX_EVALUATIONS = 30
TOLERANCE = 1e-8
# A large step with a predicted log-likelihood gain below this indicates a diverging coefficient.
LIKELIHOOD_GAIN_TOLERANCE = 1e-6
LARGE_STEP_THRESHOLD = 0.1
MAX_CONDITION_NUMBER = 1e12


class Likelihood(NamedTuple):
    """Partial log-likelihood, gradient and information matrix at a given coefficient vector."""

    value: float
    gradient: np.ndarray
    information: np.ndarray


def fit_cox(
    patients_df: DataFrame,
    time_col: str,
    event_col: str,
    predictors: Sequence[str],
    strata: Sequence[str],
) -> FitResult:
    """Fit a Cox model by maximum partial likelihood. Patients are at risk through their last day.

    Each iteration aggregates patients by stratum and day. Risk sets are cumulative sums over those
    aggregates, which avoids sorting or collecting a stratum's patient-level rows. ``time_col`` must
    be in whole days.
    """
    predictor_cols = [
        F.col(name).cast("double").alias(f"x{i}") for i, name in enumerate(predictors)
    ]
    pattern_counts_df = materialize(
        patients_df.groupBy(*strata, F.col(time_col).alias("day"), *predictor_cols).agg(
            F.count("*").alias("patients"), F.count_if(event_col).alias("events")
        )
    )
    num_patients, num_events = (
        pattern_counts_df.agg(F.sum("patients"), F.sum("events")).fillna(0).first()
    )
    if not num_events:
        return FitResult(predictors, num_patients, num_events)
    likelihood_fn = _build_likelihood_fn(pattern_counts_df, strata, len(predictor_cols))
    return FitResult(
        predictors,
        num_patients,
        num_events,
        *_maximize_likelihood(likelihood_fn, len(predictor_cols)),
    )


def _build_likelihood_fn(
    pattern_counts_df: DataFrame, strata: Sequence[str], num_predictors: int
) -> Callable[[np.ndarray], Likelihood]:
    """Return a function that evaluates the partial likelihood in one pass over the pattern counts.

    ``s``, ``s{i}`` and ``s{i}_{j}`` are the hazard-weighted zeroth, first and second moments of the
    predictors, summed over a risk set. They give the risk set's mean and covariance at each event.
    """
    x = [F.col(f"x{i}") for i in range(num_predictors)]
    index_pairs = list(combinations_with_replacement(range(num_predictors), 2))
    risk, events = F.col("risk"), F.col("events")
    moments = {
        "s": risk,
        **{f"s{i}": risk * x[i] for i in range(num_predictors)},
        **{f"s{i}_{j}": risk * x[i] * x[j] for i, j in index_pairs},
    }
    daily_aggs = [
        F.sum(events).alias("events"),
        *(F.sum(events * x[i]).alias(f"observed{i}") for i in range(num_predictors)),
        *(F.sum(moment).alias(name) for name, moment in moments.items()),
    ]
    risk_set_window = Window.partitionBy(*strata).orderBy(F.desc("day"))
    risk_set_sums = {name: F.sum(name).over(risk_set_window) for name in moments}
    means = {name: F.try_divide(name, "s") for name in moments}
    covariances = (
        means[f"s{i}_{j}"] - means[f"s{i}"] * means[f"s{j}"] for i, j in index_pairs
    )
    total_aggs = [
        F.sum(events * F.log("s")),
        F.array(*(F.sum(f"observed{i}") for i in range(num_predictors))),
        F.array(*(F.sum(events * means[f"s{i}"]) for i in range(num_predictors))),
        F.array(*(F.sum(events * covariance) for covariance in covariances)),
    ]

    def evaluate(coefficients: np.ndarray) -> Likelihood:
        log_hazard = sum_columns(
            beta * predictor
            for beta, predictor in zip(coefficients.tolist(), x, strict=True)
        )
        totals_df = (
            pattern_counts_df.withColumn("risk", F.col("patients") * F.exp(log_hazard))
            .groupBy(*strata, "day")
            .agg(*daily_aggs)
            .withColumns(risk_set_sums)
            .filter(events > 0)
            .agg(*total_aggs)
        )
        log_risk, observed, expected, upper_entries = (
            np.array(total, float) for total in totals_df.first()
        )
        upper = np.zeros((num_predictors, num_predictors))
        upper[np.triu_indices(num_predictors)] = upper_entries
        information = upper + np.triu(upper, 1).T
        return Likelihood(
            observed @ coefficients - log_risk, observed - expected, information
        )

    return evaluate


def _maximize_likelihood(
    likelihood_fn: Callable[[np.ndarray], Likelihood], num_predictors: int
) -> tuple[np.ndarray, np.ndarray] | tuple[None, None]:
    """Run Newton's method with step halving.

    Return the coefficients and standard errors, or ``(None, None)`` if the fit does not converge.
    """
    coefficients = np.zeros(num_predictors)
    best_log_likelihood = -np.inf
    step = np.zeros(num_predictors)
    for _ in range(MAX_EVALUATIONS):
        candidate = likelihood_fn(coefficients + step)
        if not candidate.value >= best_log_likelihood - TOLERANCE * abs(
            best_log_likelihood
        ):
            step /= 2
            continue
        coefficients = coefficients + step
        best_log_likelihood = candidate.value
        eigenvalues = np.linalg.eigvalsh(candidate.information)
        if eigenvalues[0] * MAX_CONDITION_NUMBER <= max(eigenvalues[-1], 1):
            break
        covariance = np.linalg.inv(candidate.information)
        step = covariance @ candidate.gradient
        if np.abs(step).max() < TOLERANCE:
            return coefficients + step, np.sqrt(np.diag(covariance))
        if (
            np.abs(step).max() > LARGE_STEP_THRESHOLD
            and step @ candidate.gradient < LIKELIHOOD_GAIN_TOLERANCE
        ):
            break
    else:
        warn_not_converged(
            "The Cox regression, which gives no estimates,", MAX_EVALUATIONS
        )
    return None, None
