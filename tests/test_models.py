"""Evaluate models on held-out patients or on synthetic data with known structure."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cohortspark.learning import classifier
from cohortspark.learning import topics
from cohortspark.plans import models
from cohortspark.plans.estimation import adjusted_odds_ratios
from tests.support import (
    DatasetBuilder,
    assert_tables_equal,
    day,
    expected,
    sorted_rows,
)


def roc_auc(labels, scores):
    positives = np.asarray(scores[labels == 1])
    negatives = np.asarray(scores[labels == 0])
    return np.mean(np.sign(positives[:, None] - negatives)) / 2 + 0.5


def read_test_auc(spark, path):
    return spark.read.parquet(path).filter("data_split = 'test'").first().roc_auc


def test_risk_model_is_calibrated_and_beats_comorbidity_baseline(
    spark, large_dir, folder
):
    result = models.pasc_risk_model(spark, large_dir, folder=folder).toPandas()
    covariates = expected(large_dir, "study_covariates").to_pandas()
    patients = result.merge(covariates, on=["syn_pt_id", "pasc_yn"])
    assert len(patients) == len(result) == len(covariates)
    assert patients.risk.between(0, 1).all()
    splits = dict(list(patients.groupby("data_split")))
    train, test = splits["train"], splits["test"]
    assert train.index_date.max() < date(2021, 10, 1) <= test.index_date.min()
    assert (
        test.index_date.max()
        <= date(2022, 1, 31)
        < splits["incomplete"].index_date.min()
    )
    assert train.risk.mean() == pytest.approx(train.pasc_yn.mean(), abs=0.002)
    auc = roc_auc(test.pasc_yn, test.risk)
    assert auc > roc_auc(test.pasc_yn, test.cci_score) + 0.05
    assert read_test_auc(spark, f"{folder}/risk_model_metrics") == pytest.approx(
        auc, abs=1e-4
    )


def test_risk_model_trains_only_on_earlier_patients(spark, tmp_path, folder):
    builder = DatasetBuilder().with_lookups()
    for i in range(200):
        patid = str(i)
        is_late = i >= 60
        is_admitted = i % 2 == 0
        start = 250 if is_late else 0
        builder.test(patid, start).add("demographic", patid=patid)
        builder.add(
            "encounter",
            patid=patid,
            enc_type="IP" if is_admitted else None,
            admit_date=day(start),
        )
        if is_admitted != is_late:
            builder.diagnose(patid, start + 60)
    models.pasc_risk_model(spark, builder.write(tmp_path), folder=folder)
    metrics_df = spark.read.parquet(f"{folder}/risk_model_metrics")
    assert sorted_rows(metrics_df, "data_split", "roc_auc") == [
        ("test", 0.0),
        ("train", 1.0),
    ]


def test_saved_risk_model_ignores_events_after_day_30(
    spark, awkward_dir, tmp_path, folder, monkeypatch
):
    first_run = models.pasc_risk_model(spark, awkward_dir, folder=folder).toArrow()
    assert first_run["risk"].null_count == 0
    monkeypatch.delattr(classifier, "train")
    assert_tables_equal(
        models.pasc_risk_model(spark, awkward_dir, folder=folder), first_run
    )

    builder = DatasetBuilder().with_lookups()
    for patid in ("ill", "well"):
        builder.test(patid).diagnose(patid, 30, "Z00").add("demographic", patid=patid)
    builder.diagnose("ill", 31).prescribe("ill", 31)
    ill, well = sorted_rows(
        models.pasc_risk_model(spark, builder.write(tmp_path), folder=folder)
    )
    assert (ill[2], well[2]) == (1, 0)
    assert ill[3] == well[3]


def test_case_finder_ranks_unseen_cases_highly(spark, large_dir, folder):
    ranked = models.uncoded_pasc_finder(spark, large_dir, folder=folder).toPandas()
    assert read_test_auc(spark, f"{folder}/case_finder_metrics") > 0.85
    patients = ranked.merge(
        expected(large_dir, "patient_outcome").to_pandas(), on="syn_pt_id"
    )
    assert roc_auc(patients.pasc_yn, patients.score) > 0.9
    assert patients.pasc_yn[patients.likely_pasc].mean() > 0.9


def test_case_finder_ranks_symptomatic_uncoded_patients_first(spark, tmp_path):
    builder = DatasetBuilder().with_lookups()
    for i in range(150):
        group = ("coded", "missed", "well")[i % 3]
        patid = f"{group}{i}"
        builder.test(patid, 300).diagnose(patid, None, "R53.83").diagnose(
            patid, 350, None
        )
        builder.diagnose(patid, 360, "Z00.00" if group == "well" else "R53.83")
        if group == "coded":
            builder.diagnose(patid, 360, "U09.9")
    ranked = sorted_rows(
        models.uncoded_pasc_finder(spark, builder.write(tmp_path)), "rank", "syn_pt_id"
    )
    assert ["missed" in patient for _, patient in ranked] == [True] * 50 + [False] * 50


def test_case_finder_ranks_exactly_the_uncoded_patients(spark, awkward_dir):
    ranked = (
        models.uncoded_pasc_finder(spark, awkward_dir).toPandas().sort_values("rank")
    )
    coded = (
        expected(awkward_dir, "extended_indications")
        .to_pandas()
        .query("index_type == 'pasc'")
    )
    cohort = expected(awkward_dir, "covid_index_event").to_pandas()
    assert sorted(ranked.syn_pt_id) == sorted(
        set(cohort.syn_pt_id) - set(coded.syn_pt_id)
    )
    assert list(ranked["rank"]) == list(range(1, len(ranked) + 1))
    assert ranked.score.is_monotonic_decreasing


@pytest.mark.parametrize("job", [models.pasc_risk_model, adjusted_odds_ratios])
def test_models_run_after_session_uses_observation(spark, awkward_dir, job):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert job(spark, awkward_dir).dropna().count() > 0


def test_clusters_converge_and_beat_any_single_feature_split(spark, data_dir, folder):
    onsets = expected(data_dir, "incident_conditions").to_pandas()
    vectors = pd.crosstab(onsets.syn_pt_id.rename("patient"), onsets.ccsr_category)
    result = models.subphenotype_clusters(spark, data_dir, folder=folder).toPandas()
    result = result.set_index("syn_pt_id").sort_index()
    assert list(result.index) == list(vectors.index)
    assert list(result.conditions) == list(vectors.sum(axis=1))

    sizes = result.cluster_no.value_counts().sort_index()
    assert list(sizes.index) == [1, 2, 3, 4]
    assert sizes.is_monotonic_decreasing
    centroids = vectors.groupby(result.cluster_no).mean()
    points = vectors.to_numpy()
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), result.cluster_no - 1]
    assert list(result.squared_distance) == pytest.approx(assigned_distances)
    assert assigned_distances == pytest.approx(distances.min(axis=1))
    for has_category in points.T:
        groups = (points[has_category == value] for value in set(has_category))
        assert assigned_distances.sum() <= sum(
            len(group) * group.var(axis=0).sum() for group in groups
        )

    for cluster_no, size, category, share in sorted_rows(
        spark.read.parquet(f"{folder}/cluster_profiles")
    ):
        assert (size, share) == (
            sizes[cluster_no],
            pytest.approx(centroids.loc[cluster_no].get(category, 0)),
        )


def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, tmp_path):
    builder = DatasetBuilder().with_lookups()
    for patid, code in (("1", "R50.9"), ("2", "R50.9"), ("3", "D64.9")):
        builder.test(patid).diagnose(patid, 50, code)
    clusters_df = models.subphenotype_clusters(spark, builder.write(tmp_path))
    assert sorted_rows(clusters_df) == [
        ("s_1", 1, 1, 0.0),
        ("s_2", 1, 1, 0.0),
        ("s_3", 1, 2, 0.0),
    ]


def test_every_patient_with_post_acute_code_gets_topic_mixture(spark, small_dir):
    aligned = expected(small_dir, "align_to_index").to_pandas().dropna()
    is_usable = aligned.days_from_index.between(31, 180) & (aligned.dx.str.len() >= 3)
    mixtures = models.diagnosis_topics(spark, small_dir).toPandas()
    assert set(mixtures.syn_pt_id) == set(aligned.syn_pt_id[is_usable])


def test_topic_model_recovers_synthetic_topics(spark, tmp_path, folder):
    rng = random.Random(3)
    builder = DatasetBuilder().with_lookups()
    for i in range(300):
        topic_prefix = "ABC"[i % 3]
        patid = f"{topic_prefix}{i}"
        builder.test(patid).diagnose(patid, 5, "J96.0").diagnose(patid, 60, None)
        for code_suffix in rng.sample(range(10), 5):
            builder.diagnose(
                patid, rng.randint(31, 180), f"{topic_prefix}1{code_suffix}"
            )
    data_dir = builder.write(tmp_path)
    result = models.diagnosis_topics(
        spark, data_dir, topics=3, folder=folder
    ).toPandas()
    assert list(result.groupby("syn_pt_id").topic_weight.sum()) == pytest.approx(
        [1] * 300
    )
    dominant_topics = result.loc[result.groupby("syn_pt_id").topic_weight.idxmax()]
    for patient, codes in zip(
        dominant_topics.syn_pt_id, dominant_topics.topic_codes, strict=True
    ):
        assert {code[0] for code in codes.split()} == {patient.removeprefix("s_")[0]}
    assert spark.read.parquet(f"{folder}/topic_codes").count() == 30


def test_topic_model_normalizes_codes_and_keeps_full_vocabulary(
    spark, tmp_path, monkeypatch
):
    codes = [f"A{i // 1_000:02}.{i % 1_000}" for i in range(21_000)]
    builder = DatasetBuilder().with_lookups().diagnose("0", 60, " a001 ")
    fit_calls = []
    for i, code in enumerate(codes):
        builder.test(str(i)).diagnose(str(i), 60, code)
    original_fit = topics.LDA.fit

    def spy_fit(estimator, documents_df):
        model = original_fit(estimator, documents_df)
        term_count = sum(
            row.features.numNonzeros()
            for row in documents_df.select("features").collect()
        )
        fit_calls.append(
            (estimator.getSubsamplingRate(), model.vocabSize(), term_count)
        )
        return model

    monkeypatch.setattr(topics.LDA, "fit", spy_fit)
    monkeypatch.setattr(topics, "ITERATIONS", 1)
    models.diagnosis_topics(spark, builder.write(tmp_path), topics=2, min_patients=1)
    assert fit_calls == [(1.0, 21_000, 21_001)]
