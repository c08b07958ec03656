"""Patient-level co-occurrence statistics for pairs of categories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.operators.incidence import cohort_size_subquery
from cohortspark.vocabulary import CATEGORY_COL, PATIENT_KEY


def compute_category_pairs(onsets: DataFrame, cohort: DataFrame) -> DataFrame:
    """Compute overlap, onset order, Jaccard index and lift for each co-occurring category pair.

    Each patient has few onsets, so pairs are generated per patient and partially aggregated before
    the shuffle. Self-pairs are included to count the patients per category in the same pass.
    """
    onset = F.struct(
        F.col(CATEGORY_COL).alias("name"), F.col("days_incidence").alias("day")
    )
    remaining_onsets = F.slice("onsets", F.col("position") + 1, F.size("onsets"))
    pairs = (
        onsets.groupBy(PATIENT_KEY)
        .agg(F.sort_array(F.collect_list(onset)).alias("onsets"))
        .select("onsets", F.posexplode("onsets").alias("position", "a"))
        .select("a", F.explode(remaining_onsets).alias("b"))
        .groupBy(
            F.col("a.name").alias("category_a"), F.col("b.name").alias("category_b")
        )
        .agg(
            F.count("*").alias("patients"),
            F.count_if(F.col("a.day") < F.col("b.day")).alias("a_first"),
            F.count_if(F.col("b.day") < F.col("a.day")).alias("b_first"),
        )
    )
    # A category's self-pair has the highest patient count, so the max is the category size.
    size_a = F.max("patients").over(Window.partitionBy("category_a"))
    size_b = F.max("patients").over(Window.partitionBy("category_b"))
    overlap = F.col("patients").cast("double")
    return (
        pairs.withColumns(
            {"size_sum": size_a + size_b, "size_product": size_a * 1.0 * size_b}
        )
        .withColumn("jaccard", overlap / (F.col("size_sum") - overlap))
        .withColumn(
            "lift", overlap * cohort_size_subquery(cohort) / F.col("size_product")
        )
        .drop("size_sum", "size_product")
        .filter(F.col("category_a") != F.col("category_b"))
    )
