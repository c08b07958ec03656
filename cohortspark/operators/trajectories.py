"""Sequential pattern mining over patient events, extending prefixes one item at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.runtime import create_local_dataframe, resolve_output_folder, union_all
from cohortspark.sources.files import save_table
from cohortspark.vocabulary import PATIENT_KEY

SEQUENCE_SCHEMA = """
    items array<string>, patients bigint, continued_share double, median_last_day double"""


def mine_frequent_sequences(events: DataFrame, min_patients: int) -> DataFrame:
    """Find item sequences on strictly increasing days that occur in at least ``min_patients``.

    Only frequent sequences are extended. The projected database has one row per sequence and
    supporting patient, holding that patient's remaining events. An iteration therefore needs no
    join on the patient key, and a patient with many events is spread over one row per sequence.

    Args:
        events: One row per patient and ``item``, with its ``day``.

    Returns:
        Each sequence's ``items``, its support (``patients``), that support as a fraction of its
        prefix's (the sequence without its last item), and the median day of the last item.
    """
    spark = events.sparkSession
    folder = resolve_output_folder(spark)
    results = [create_local_dataframe(spark, [], SEQUENCE_SCHEMA)]
    projected = events.groupBy(PATIENT_KEY).agg(
        F.collect_list(F.struct("day", "item")).alias("later")
    )
    projected = projected.select(
        F.array().cast("array<string>").alias("items"),
        F.lit(None).cast("bigint").alias("patients"),
        "later",
    )
    while not (
        projected := save_table(projected, folder, f"followers-{len(results)}")
    ).isEmpty():
        candidates = projected.select("*", F.inline("later")).withColumn(
            "items", F.array_append("items", F.col("item"))
        )
        # Days are integers bounded by the horizon, so the exact median needs only a small histogram.
        candidate_stats = candidates.groupBy("items").agg(
            F.count("*").alias("patients"),
            (F.count("*") / F.max("patients")).alias("continued_share"),
            F.median("day").alias("median_last_day"),
        )
        frequent = candidate_stats.filter(F.col("patients") >= min_patients)
        results.append(save_table(frequent, folder, f"sequences-{len(results)}"))
        remaining_events = F.filter("later", lambda event: event["day"] > F.col("day"))
        projected = (
            candidates.drop("patients")
            .join(results[-1].select("items", "patients"), "items")
            .select("items", "patients", remaining_events.alias("later"))
            .hint("rebalance")
        )
    return union_all(results)
