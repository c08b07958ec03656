"""Risk ratios, odds ratios and standardised rates from counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.runtime import create_local_dataframe

Z_95 = 1.96


def with_risk_ratio(counts_df: DataFrame) -> DataFrame:
    """Add ``risk_ratio`` to the output of ``compute_incidence_by_arm``.

    The ratio is null unless both arms have at least one incident event.
    """
    case_risk = F.col("cases_incident") / F.col("cases_at_risk")
    control_risk = F.col("controls_incident") / F.col("controls_at_risk")
    both_arms_have_events = F.least("cases_incident", "controls_incident") > 0
    return counts_df.withColumn(
        "risk_ratio", F.when(both_arms_have_events, case_risk / control_risk)
    )


def with_confidence_limits(ratios_df: DataFrame) -> DataFrame:
    """Add 95% confidence limits for ``risk_ratio`` using a log-scale normal approximation."""
    case_variance, control_variance = (
        F.try_divide(F.lit(1), f"{arm}_incident")
        - F.try_divide(F.lit(1), f"{arm}_at_risk")
        for arm in ("cases", "controls")
    )
    error_factor = F.exp(Z_95 * F.sqrt(case_variance + control_variance))
    ratio = F.col("risk_ratio")
    return ratios_df.withColumns(
        {"ci_low": ratio / error_factor, "ci_high": ratio * error_factor}
    )


def compute_mantel_haenszel(
    patients_df: DataFrame, exposures: Sequence[str], strata: Sequence[str]
) -> DataFrame:
    """Compute each exposure's 2x2 table against ``pasc_yn``, with crude and pooled odds ratios."""
    is_exposed = F.col("is_exposed")
    has_pasc = F.col("pasc_yn") == 1
    cells = {
        "exposed_pasc": is_exposed & has_pasc,
        "exposed_other": is_exposed & ~has_pasc,
        "unexposed_pasc": ~is_exposed & has_pasc,
        "unexposed_other": ~is_exposed & ~has_pasc,
    }
    contingency_df = (
        patients_df.unpivot(
            [*strata, "pasc_yn"], list(exposures), "exposure", "is_exposed"
        )
        .groupBy("exposure", *strata)
        .agg(*(F.count_if(condition).alias(name) for name, condition in cells.items()))
    )
    a, b, c, d = (F.col(name).cast("double") for name in cells)
    stratum_size = a + b + c + d
    ratios_df = contingency_df.groupBy("exposure").agg(
        *(F.sum(name).alias(name) for name in cells),
        F.try_divide(F.sum(a) * F.sum(d), F.sum(b) * F.sum(c)).alias(
            "crude_odds_ratio"
        ),
        F.try_divide(F.sum(a * d / stratum_size), F.sum(b * c / stratum_size)).alias(
            "pooled_odds_ratio"
        ),
    )
    exposures_df = create_local_dataframe(
        patients_df.sparkSession, zip(exposures), "exposure string"
    )
    return exposures_df.join(ratios_df, "exposure", "left").fillna(0, list(cells))


def compute_paired_odds_ratios(
    first_occurrences_df: DataFrame, pair_key: str, category: str
) -> DataFrame:
    """Compute matched-pair outcome counts and the conditional odds ratio for each category.

    A pair is included only if neither member had the category before. The ratio is based on the
    discordant pairs, in which exactly one member developed it (McNemar).

    Args:
        first_occurrences_df: Each member's first occurrences, with ``is_case`` and the
            ``pair_key`` column.
    """
    case_has_outcome = F.col("case_has")
    control_has_outcome = F.col("control_has")
    case_only = F.col("case_only")
    control_only = F.col("control_only")
    is_estimable = F.least(case_only, control_only) > 0
    ratio = case_only / control_only
    error_factor = F.exp(Z_95 * F.sqrt(1 / case_only + 1 / control_only))
    estimates = {
        "odds_ratio": ratio,
        "ci_low": ratio / error_factor,
        "ci_high": ratio * error_factor,
    }
    return (
        first_occurrences_df.groupBy(pair_key, category)
        .agg(
            F.min("first_offset").alias("earliest"),
            F.bool_or("is_case").alias("case_has"),
            F.bool_or(~F.col("is_case")).alias("control_has"),
        )
        .filter(F.col("earliest") >= 0)
        .groupBy(category)
        .agg(
            F.count_if(case_has_outcome & control_has_outcome).alias("both"),
            F.count_if(~control_has_outcome).alias("case_only"),
            F.count_if(~case_has_outcome).alias("control_only"),
        )
        .withColumns(
            {name: F.when(is_estimable, value) for name, value in estimates.items()}
        )
    )


def compute_standardized_rates(
    patients_df: DataFrame, group_column: str, strata: Sequence[str]
) -> DataFrame:
    """Compare each group's observed ``pasc_yn`` count to that expected from pooled stratum rates."""
    stratum_window = Window.partitionBy(*strata)
    pooled_rate = F.sum("observed").over(stratum_window) / F.sum("patients").over(
        stratum_window
    )
    return (
        patients_df.groupBy(group_column, *strata)
        .agg(F.count("*").alias("patients"), F.sum("pasc_yn").alias("observed"))
        .withColumn("expected", F.col("patients") * pooled_rate)
        .groupBy(group_column)
        .agg(
            *(F.sum(name).alias(name) for name in ("patients", "observed", "expected"))
        )
        .withColumn("crude_rate", F.col("observed") / F.col("patients"))
        .withColumn("standardized_ratio", F.try_divide("observed", "expected"))
    )
