"""Binary classifier shared by the risk and case-finding models."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.sources.filesystem import HadoopPath, mark_as_managed_output

log = logging.getLogger(__name__)

COMPLETION_MARKER = "_complete"
TOLERANCE = 1e-5
DEFAULT_PROBABILITY = 0.5
SCORE_LEVELS = 100_000

# The ridge penalty equals a normal prior on each coefficient with standard deviation of about 0.3.
PRIOR_PRECISION = 10


def with_features(
    patients_df: DataFrame, numeric_cols: Sequence[str], tokens: str, num_buckets: int
) -> DataFrame:
    """Add ``features`` from numeric columns and a token array hashed into ``num_buckets`` buckets.

    Feature hashing needs no vocabulary, so a saved model can score unseen sites and codes.
    """
    hasher = HashingTF(
        inputCol=tokens, outputCol="hashed", numFeatures=num_buckets, binary=True
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "hashed"], outputCol="features"
    )
    features_df = assembler.transform(hasher.transform(patients_df)).drop("hashed")
    # Clear the assembler's per-feature metadata, which would be serialized with every task.
    return features_df.withMetadata("features", {})


def is_trained(spark: SparkSession, path: str) -> bool:
    """Return whether a fully saved model exists at ``path``."""
    return HadoopPath(spark, f"{path}/{COMPLETION_MARKER}").exists()


def train(training_df: DataFrame, label: str, path: str) -> None:
    """Fit and save a ridge logistic regression. Nothing is saved if the training set is empty.

    The regularization strength decreases as the training set grows. The intercept is not
    penalized, so the mean prediction equals the observed positive rate.
    """
    num_examples = training_df.count()
    if not num_examples:
        log.warning("There are no patients to learn %s from", label)
        return
    estimator = LogisticRegression(
        labelCol=label,
        regParam=PRIOR_PRECISION / num_examples,
        standardization=False,
        tol=TOLERANCE,
    )
    mark_as_managed_output(training_df.sparkSession, path)
    estimator.fit(training_df).write().overwrite().save(path)
    HadoopPath(training_df.sparkSession, f"{path}/{COMPLETION_MARKER}").create()


def with_probability(patients_df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Replace ``features`` with the saved model's predicted probability, or 0.5 if none exists."""
    if not is_trained(patients_df.sparkSession, path):
        return patients_df.withColumn(output_col, F.lit(DEFAULT_PROBABILITY)).drop(
            "features"
        )
    # Load from storage: a freshly fitted model references its session, which may not serialize.
    scored_df = LogisticRegressionModel.load(path).transform(patients_df)
    probability = vector_to_array(F.col("probability"))[1]
    return scored_df.select(*patients_df.columns, probability.alias(output_col)).drop(
        "features"
    )


def evaluate(
    scored_df: DataFrame, split_col: str, label: str, probability_col: str
) -> DataFrame:
    """Compute the patient count, observed positive rate, mean prediction and ROC AUC per split.

    Probabilities are binned to five decimal places, so the ranking window covers at most 100,001
    rows per split regardless of patient count. Ties count as half a concordant pair.
    """
    score_bin = F.floor(F.col(probability_col) * SCORE_LEVELS).alias("level")
    bins_df = scored_df.groupBy(split_col, score_bin).agg(
        F.sum(label).cast("double").alias("positives"),
        F.sum(1 - F.col(label)).cast("double").alias("negatives"),
        F.sum(probability_col).alias("predicted"),
    )
    cumulative_window = Window.partitionBy(split_col).orderBy("level")
    negatives_below = (
        F.sum("negatives").over(cumulative_window) - F.col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return (
        bins_df.withColumn("wins", F.col("positives") * negatives_below)
        .groupBy(split_col)
        .agg(
            (positives + negatives).cast("bigint").alias("patients"),
            (positives / (positives + negatives)).alias("observed_share"),
            (F.sum("predicted") / (positives + negatives)).alias("mean_prediction"),
            F.try_divide(F.sum("wins"), positives * negatives).alias("roc_auc"),
        )
    )
