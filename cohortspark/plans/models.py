"""Jobs that train and apply machine learning models on the cohort."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.functions.codes import code_family, normalize_code
from cohortspark.functions.offsets import is_post_acute
from cohortspark.learning import case_finding, classifier, risk
from cohortspark.learning.clusters import cluster_patients
from cohortspark.learning.topics import fit_topic_model
from cohortspark.operators.indications import filter_to_period
from cohortspark.operators.onsets import align_events_to_index
from cohortspark.plans.study import Study
from cohortspark.runtime import materialize, resolve_output_folder
from cohortspark.sources.files import save_table
from cohortspark.sources.filesystem import child_path
from cohortspark.vocabulary import CODED_PASC, OFFSET_COL, PATIENT_KEY

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
INCOMPLETE = "incomplete"
PASC_CODE_START_DATE = date(2021, 10, 1)
HOLDOUT_MODULUS = 5


def pasc_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    test_from: date = date(2021, 10, 1),
    folder: str | None = None,
    retrain: bool = False,
) -> DataFrame:
    """Predict each patient's long-COVID risk from features available at the end of the blackout.

    The model is trained on patients infected before ``test_from`` and tested on later ones with
    full follow-up. It is saved as ``risk_model`` and reused by later runs on the same folder
    unless ``retrain`` is set. Evaluation metrics per split are saved as ``risk_model_metrics``.
    """
    study = Study(spark, data_dir, design)
    folder = resolve_output_folder(spark, folder)
    history_df = risk.summarize_early_history(
        study.history, study.outcome_days, study.index, design.window
    )
    index_date_cutoff = design.period.end - timedelta(days=design.window.horizon)
    split_expr = (
        F.when(F.col("index_date") > index_date_cutoff, INCOMPLETE)
        .when(F.col("index_date") < test_from, TRAIN)
        .otherwise(TEST)
    )
    features_df = risk.risk_features(study.covariates(), history_df)
    patients_df = materialize(
        features_df.select(
            PATIENT_KEY, split_expr.alias("data_split"), "pasc_yn", "features"
        )
    )

    model_path = child_path(folder, "risk_model")
    if retrain or not classifier.is_trained(spark, model_path):
        classifier.train(
            patients_df.filter(F.col("data_split") == TRAIN), "pasc_yn", model_path
        )
    scored_df = classifier.with_probability(patients_df, model_path, "risk")
    _report_model_metrics(scored_df, "pasc_yn", "risk", folder, "risk_model_metrics")
    return scored_df


def uncoded_pasc_finder(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    seed: int = 0,
    folder: str | None = None,
) -> DataFrame:
    """Rank patients without a long-COVID code by their similarity to patients with one.

    The model is trained only on patients whose follow-up reached the date the code was introduced;
    a fifth of them are held out. Evaluation metrics are saved as ``case_finder_metrics``.
    """
    study = Study(spark, data_dir, design)
    folder = resolve_output_folder(spark, folder)
    coded_df = (
        study.indications([CODED_PASC])
        .groupBy(PATIENT_KEY)
        .agg(F.lit(1).alias("is_coded"))
    )
    min_index_date = PASC_CODE_START_DATE - timedelta(days=design.window.horizon)
    split_expr = (
        F.when(F.col("index_date") < min_index_date, "before_code")
        .when(
            F.pmod(F.xxhash64(F.lit(seed), PATIENT_KEY), F.lit(HOLDOUT_MODULUS)) == 0,
            TEST,
        )
        .otherwise(TRAIN)
    )
    cohort_df = materialize(
        study.describe(study.index, "left")
        .select(PATIENT_KEY, "site", "index_date", "sex", "age_as_of_index_group")
        .withColumn("data_split", split_expr)
        .join(coded_df, PATIENT_KEY, "left")
        .fillna(0, ["is_coded"])
    )
    event_dfs = (
        study.tables[name] for name in ("diagnosis", "prescribing", "encounter")
    )
    pasc_codes = design.diagnosis_code_sets[CODED_PASC]
    patients_df = materialize(
        case_finding.post_acute_features(
            cohort_df, *event_dfs, pasc_codes, design.window, study.heavy
        )
    )

    model_path = child_path(folder, "case_finder")
    classifier.train(
        patients_df.filter(F.col("data_split") == TRAIN), "is_coded", model_path
    )
    scored_df = classifier.with_probability(patients_df, model_path, "score")
    _report_model_metrics(scored_df, "is_coded", "score", folder, "case_finder_metrics")
    holdout_cases_df = scored_df.filter(
        (F.col("is_coded") == 1) & (F.col("data_split") == TEST)
    )
    return case_finding.rank_uncoded(scored_df, holdout_cases_df)


def subphenotype_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    clusters: int = 4,
    folder: str | None = None,
) -> DataFrame:
    """Identify subtypes of long COVID by clustering patients on their sets of new conditions.

    Each cluster's size and share of patients per category are saved as ``cluster_profiles``.
    """
    study = Study(spark, data_dir, design)
    assignments_df, profiles_df = cluster_patients(
        study.new_conditions, study.category_names, clusters
    )
    save_table(profiles_df, resolve_output_folder(spark, folder), "cluster_profiles")
    return assignments_df


def diagnosis_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    topics: int = 8,
    min_patients: int = 5,
    seed: int = 0,
    folder: str | None = None,
) -> DataFrame:
    """Fit a topic model to post-acute diagnosis codes and return each patient's topic mixture.

    The outcome definition is not used. Codes are normalised, and only values too short to identify
    a code family are dropped. Each topic's top codes are saved as ``topic_codes``.
    """
    study = Study(spark, data_dir, design)
    in_period_df = filter_to_period(
        study.tables["diagnosis"], design.period, day="admit_date"
    )
    aligned_df = align_events_to_index(
        in_period_df.select(PATIENT_KEY, "admit_date", "dx"),
        study.index,
        heavy=study.heavy,
    )
    post_acute_df = aligned_df.filter(is_post_acute(OFFSET_COL, design.window))
    normalized_df = post_acute_df.select(PATIENT_KEY, normalize_code("dx").alias("dx"))
    patient_codes_df = normalized_df.filter(code_family("dx").isNotNull()).distinct()
    mixtures_df, topic_codes_df = fit_topic_model(
        patient_codes_df, topics, min_patients, seed
    )
    save_table(topic_codes_df, resolve_output_folder(spark, folder), "topic_codes")
    return mixtures_df


def _report_model_metrics(
    scored_df: DataFrame, label_col: str, score_col: str, folder: str, name: str
) -> None:
    metrics_df = classifier.evaluate(scored_df, "data_split", label_col, score_col)
    test_metrics = (
        save_table(metrics_df, folder, name).filter(F.col("data_split") == TEST).first()
    )
    log.info(
        "Test area under the ROC curve in %s: %s",
        name,
        test_metrics and test_metrics.roc_auc,
    )
