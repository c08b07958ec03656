"""Regression results and convergence warnings."""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.runtime import create_local_dataframe


class ConvergenceWarning(UserWarning):
    """An iterative fit reached its iteration limit before converging."""


def warn_not_converged(model_name: str, max_iterations: int) -> None:
    """Warn that a fit stopped at its iteration limit."""
    warnings.warn(
        f"{model_name} had not settled after {max_iterations} steps",
        ConvergenceWarning,
        stacklevel=3,
    )


@dataclass(frozen=True)
class FitResult:
    """Fitted coefficients by term. They are None if the likelihood has no unique finite maximum."""

    terms: Sequence[str]
    patients: int
    events: int
    coefficients: np.ndarray | None = None
    std_errors: np.ndarray | None = None

    def table(self, spark: SparkSession, ratio_col: str) -> DataFrame:
        """Return one row per term, with exp(coefficient) in ``ratio_col``.

        ``std_error`` is the standard error of the coefficient, not of the ratio.
        """
        if self.coefficients is None:
            rows = [(term, None, None) for term in self.terms]
        else:
            rows = zip(
                self.terms, np.exp(self.coefficients), self.std_errors, strict=True
            )
        estimates_df = create_local_dataframe(
            spark, rows, f"term string, {ratio_col} double, std_error double"
        )
        return estimates_df.withColumn("patients", F.lit(self.patients).cast("bigint"))
