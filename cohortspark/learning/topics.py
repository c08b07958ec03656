"""Topic modeling of diagnosis codes with latent Dirichlet allocation, one document per patient."""

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.codes import code_family
from cohortspark.operators.lookups import join_lookup
from cohortspark.runtime import create_local_dataframe, materialize
from cohortspark.vocabulary import PATIENT_KEY

ITERATIONS = 30
TERMS_PER_TOPIC = 10

MIXTURE_SCHEMA = (
    f"{PATIENT_KEY} string, topic_no int, topic_weight double, topic_codes string"
)
TOPIC_SCHEMA = "topic_no int, code_rank int, code string, code_weight double"


def fit_topic_model(
    patient_codes: DataFrame, count: int, min_patients: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Fit an LDA model with ``count`` topics.

    Codes with fewer than ``min_patients`` patients are rolled up to their code family. Every
    iteration uses all patients. The model stores one weight per topic and vocabulary term, so its
    size depends on the coding systems rather than on the number of patients.

    Args:
        patient_codes: One row per patient and ``dx`` of at least three characters.

    Returns:
        The topic mixtures (one row per patient and topic, with weights summing to 1 per patient)
        and the top codes of each topic.
    """
    spark = patient_codes.sparkSession
    bags = _build_bags_of_terms(materialize(patient_codes), min_patients)
    terms = bags.select(F.explode("terms").alias("term"))
    vocabulary = sorted(term for (term,) in terms.distinct().collect())
    if not vocabulary:
        return create_local_dataframe(
            spark, [], MIXTURE_SCHEMA
        ), create_local_dataframe(spark, [], TOPIC_SCHEMA)

    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features")
    documents = vectorizer.transform(bags).withMetadata("features", {})
    lda = LDA(
        k=count, maxIter=ITERATIONS, subsamplingRate=1.0, learningOffset=1.0, seed=seed
    )
    model = lda.fit(documents)

    topics = sorted(model.describeTopics(TERMS_PER_TOPIC).collect())
    topic_labels = [
        " ".join(vocabulary[term] for term in topic.termIndices) for topic in topics
    ]
    top_codes = [
        (topic_index + 1, rank, vocabulary[term], weight)
        for topic_index, indices, weights in topics
        for rank, (term, weight) in enumerate(
            zip(indices, weights, strict=True), start=1
        )
    ]
    topic_weights = F.posexplode(vector_to_array(F.col("topicDistribution")))
    mixtures = (
        model.transform(documents)
        .select(PATIENT_KEY, topic_weights.alias("topic", "topic_weight"))
        .select(
            PATIENT_KEY,
            (F.col("topic") + 1).alias("topic_no"),
            "topic_weight",
            F.lit(topic_labels)[F.col("topic")].alias("topic_codes"),
        )
    )
    return mixtures, create_local_dataframe(spark, top_codes, TOPIC_SCHEMA)


def _build_bags_of_terms(patient_codes: DataFrame, min_patients: int) -> DataFrame:
    """Collect distinct terms per patient, partitioned across all cores in deterministic order."""
    frequent_codes = (
        patient_codes.groupBy("dx").count().filter(F.col("count") >= min_patients)
    )
    term = F.when(F.col("count").isNull(), code_family("dx")).otherwise(F.col("dx"))
    return materialize(
        join_lookup(patient_codes, frequent_codes, "dx", "left")
        .select(PATIENT_KEY, term.alias("term"))
        .distinct()
        .repartition(
            patient_codes.sparkSession.sparkContext.defaultParallelism, PATIENT_KEY
        )
        .groupBy(PATIENT_KEY)
        .agg(F.collect_list("term").alias("terms"))
        .sortWithinPartitions(PATIENT_KEY)
    )
