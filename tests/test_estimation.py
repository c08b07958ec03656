"""Compare estimators with brute-force, patient-level reference implementations."""

from collections import Counter

import numpy as np
import pytest

from cohortspark.plans import estimation
from cohortspark.runtime import create_local_dataframe
from cohortspark.stats.cox import fit_cox
from cohortspark.stats.logistic import fit_logistic
from cohortspark.stats.raking import compute_raking_weights
from tests.support import assert_tables_equal, expected, sorted_rows

MARGIN_COLUMNS = ["site", "sex", "race_ethnicity"]
# Predictors with complete or quasi-complete separation, perfect collinearity or zero variance.
UNESTIMABLE_PREDICTORS = ["outcome", "NOT outcome AND id > 20", "2 * first", "1"]


def load_model_data(data_dir):
    patients = expected(data_dir, "study_covariates").to_pandas(date_as_object=False)
    valid_patients = patients[patients.age_as_of_index.between(0, 110)]
    return valid_patients.assign(
        female=valid_patients.sex == "Female",
        age_decades=valid_patients.age_as_of_index / 10,
    )


def fit_newton_raphson(compute_derivatives, num_coefficients):
    coefficients = np.zeros(num_coefficients)
    for _ in range(15):
        gradient, information = compute_derivatives(coefficients)
        coefficients += np.linalg.solve(information, gradient)
    return coefficients, np.sqrt(np.diag(np.linalg.inv(information)))


def fit_reference_logistic(patients, outcome, predictors):
    x = np.column_stack(
        [np.ones(len(patients)), patients[list(predictors)].to_numpy(float)]
    )

    def compute_derivatives(coefficients):
        p = 1 / (1 + np.exp(-x @ coefficients))
        return x.T @ (patients[outcome].to_numpy(float) - p), (x.T * p * (1 - p)) @ x

    coefficients, std_errors = fit_newton_raphson(compute_derivatives, x.shape[1])
    return coefficients, std_errors, 1 / (1 + np.exp(-x @ coefficients))


def test_odds_ratios(spark, data_dir):
    patients = load_model_data(data_dir).query("index_date <= '2022-01-31'")
    coefficients, std_errors, _ = fit_reference_logistic(
        patients, "pasc_yn", estimation.RISK_FACTORS
    )
    result = estimation.adjusted_odds_ratios(spark, data_dir).toPandas()
    assert list(result.term) == ["intercept", *estimation.RISK_FACTORS]
    assert list(result.odds_ratio) == pytest.approx(np.exp(coefficients), rel=1e-8)
    assert list(result.std_error) == pytest.approx(std_errors, rel=1e-7)
    assert set(result.patients) == {len(patients)}


def test_hazard_ratios(spark, data_dir):
    patients = load_model_data(data_dir).merge(
        expected(data_dir, "followup_time").to_pandas(), on="syn_pt_id"
    )
    x = patients[list(estimation.RISK_FACTORS)].to_numpy(float)
    days = patients.followup_days.to_numpy()
    site = patients.site.to_numpy()
    onsets = np.flatnonzero(patients.end_reason == "pasc")

    def compute_derivatives(coefficients):
        gradient, information = 0, 0
        for case in onsets:
            at_risk = x[(site == site[case]) & (days >= days[case])]
            weights = np.exp(at_risk @ coefficients)
            gradient += x[case] - np.average(at_risk, axis=0, weights=weights)
            information += np.cov(at_risk.T, aweights=weights, bias=True)
        return gradient, information

    coefficients, std_errors = fit_newton_raphson(compute_derivatives, x.shape[1])
    result = estimation.onset_hazard_ratios(spark, data_dir).toPandas()
    assert list(result.hazard_ratio) == pytest.approx(np.exp(coefficients), rel=1e-8)
    assert list(result.std_error) == pytest.approx(std_errors, rel=1e-7)
    assert set(zip(result.patients, result.onsets, strict=True)) == {
        (len(patients), len(onsets))
    }


def make_patients_df(spark, second_predictor):
    columns = (
        "id",
        "id % 3 = 0 AS outcome",
        "id % 5 AS first",
        "id % 7 AS days",
        "'a' AS site",
    )
    return (
        spark.range(40)
        .selectExpr(*columns)
        .selectExpr("*", f"{second_predictor} AS second")
    )


@pytest.mark.parametrize("predictor", [*UNESTIMABLE_PREDICTORS, "outcome AND id > 20"])
def test_no_odds_ratios_without_unique_finite_mle(spark, predictor):
    fit = fit_logistic(
        make_patients_df(spark, predictor), "outcome", ["first", "second"]
    )
    assert fit.coefficients is None
    assert (fit.patients, fit.events) == (40, 14)


@pytest.mark.parametrize("predictor", UNESTIMABLE_PREDICTORS)
def test_no_hazard_ratios_without_unique_finite_mle(spark, predictor):
    fit = fit_cox(
        make_patients_df(spark, predictor),
        "days",
        "outcome",
        ["first", "second"],
        ["site"],
    )
    assert fit.coefficients is None
    assert (fit.patients, fit.events) == (40, 14)


def test_propensity_weights(spark, data_dir):
    patients = load_model_data(data_dir).query(
        "index_date >= '2022-01-01' and age_as_of_index >= 18"
    )
    patients = patients.sort_values("syn_pt_id")
    *_, propensity = fit_reference_logistic(
        patients, "treated", estimation.TREATMENT_PREDICTORS
    )
    p_treated = patients.treated.mean()
    weight = np.where(
        patients.treated, p_treated / propensity, (1 - p_treated) / (1 - propensity)
    )
    weighted_df = estimation.treatment_propensity_weights(spark, data_dir)
    result = weighted_df.toPandas().sort_values("syn_pt_id")
    assert list(result.syn_pt_id) == list(patients.syn_pt_id)
    assert list(result.propensity) == pytest.approx(propensity, rel=1e-8)
    assert list(result.weight) == pytest.approx(weight, rel=1e-8)


def test_weighting_improves_covariate_balance(spark, large_dir, folder):
    estimation.treatment_propensity_weights(spark, large_dir, folder=folder)
    balance = spark.read.parquet(f"{folder}/covariate_balance").toPandas()
    assert set(balance.covariate) == set(estimation.TREATMENT_PREDICTORS)
    assert (
        balance.difference_after.abs().max()
        < 0.1
        < balance.difference_before.abs().max()
    )


def test_raking(spark, data_dir):
    population = (
        expected(data_dir, "latest_demographics").to_pandas().fillna({"sex": "(null)"})
    )
    cohort = population[
        population.syn_pt_id.isin(
            expected(data_dir, "covid_index_event")["syn_pt_id"].to_pylist()
        )
    ]
    for margin in MARGIN_COLUMNS:
        population = population[population[margin].isin(cohort[margin])]
    cohort = cohort.assign(weight=1.0)
    for margin in MARGIN_COLUMNS * 25:
        target = cohort[margin].map(population[margin].value_counts())
        cohort.weight *= target / cohort.groupby(margin).weight.transform("sum")
    weights = dict(sorted_rows(estimation.raking_weights(spark, data_dir)))
    assert weights == pytest.approx(
        cohort.set_index("syn_pt_id").weight.to_dict(), rel=1e-9
    )
    assert sum(weights.values()) == pytest.approx(len(population))


def test_distributed_raking_matches_in_memory_raking(spark):
    rows = [
        (n, "abc"[n % 3], [None, "x", "y", "z"][n % 4], n % 5 == 0 and n % 4 < 3)
        for n in range(97)
    ]
    population_df = create_local_dataframe(
        spark, rows, "id int, site string, sex string, member boolean"
    )
    results = (
        compute_raking_weights(population_df, "member", ["site", "sex"], 3, limit)
        for limit in (0, 100)
    )
    assert_tables_equal(*results)


def test_bootstrap_intervals(spark, big_or_awkward_dir):
    burdens = Counter(
        expected(big_or_awkward_dir, "incident_conditions")["syn_pt_id"].to_pylist()
    )
    cohort = expected(big_or_awkward_dir, "covid_index_event").to_pandas()
    result = sorted_rows(
        estimation.bootstrap_condition_burden(spark, big_or_awkward_dir)
    )
    assert [row[0] for row in result] == sorted(set(cohort.site))
    for site, patient_count, mean, *bounds in result:
        values = np.array(
            [burdens[patient] for patient in cohort.syn_pt_id[cohort.site == site]]
        )
        means = (
            np.random.default_rng(1).choice(values, (5_000, len(values))).mean(axis=1)
        )
        tolerance = 0.5 * values.std() / np.sqrt(len(values)) + 1 / len(values)
        assert (patient_count, mean) == (len(values), pytest.approx(values.mean()))
        assert bounds == pytest.approx(np.percentile(means, [2.5, 97.5]), abs=tolerance)


def test_bootstrap_depends_on_seed_not_partitioning(spark, awkward_dir, configure):
    baseline = sorted_rows(estimation.bootstrap_condition_burden(spark, awkward_dir))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        sorted_rows(estimation.bootstrap_condition_burden(spark, awkward_dir))
        == baseline
    )
    assert (
        sorted_rows(estimation.bootstrap_condition_burden(spark, awkward_dir, seed=1))
        != baseline
    )
