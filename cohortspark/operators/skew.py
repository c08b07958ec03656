"""Skew-resistant joins for event data that cannot be pre-aggregated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.runtime import MAX_BROADCAST_KEYS

SAMPLE_FRACTION = 0.01
HEAVY_KEY_ROWS = 5_000
# Any key outside the 500 most frequent accounts for at most 0.2% of the rows.
MAX_SKEWED_KEYS = 500
SALTS_PER_PARTITION = 4
JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def heavy_keys(df: DataFrame, key: str) -> list:
    """Detect skewed keys, including null, by sampling. They affect partitioning, not results."""
    counts = df.select(key).sample(SAMPLE_FRACTION, seed=0).groupBy(key).count()
    heavy = counts.filter(F.col("count") >= HEAVY_KEY_ROWS * SAMPLE_FRACTION)
    return [
        row[key] for row in heavy.orderBy(F.desc("count"), key).take(MAX_SKEWED_KEYS)
    ]


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    how: str = "inner",
    heavy: Sequence | None = None,
) -> DataFrame:
    """Join ``left_df`` to ``right_df``, salting skewed keys to spread them across all tasks.

    Only the ``right_df`` rows with skewed keys are replicated. The salt is a hash of the row and
    its input partition ID, so it also splits exact duplicates and is deterministic across task
    retries. If ``heavy`` is not provided, the skewed keys are detected with an extra scan.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"A salted join is one of {JOIN_TYPES}, not {how!r}")
    if heavy is None:
        heavy = [] if left_df.isStreaming else heavy_keys(left_df, key)
    if not heavy:
        return left_df.join(right_df, key, how)
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_skewed = F.isnull(key) | F.col(key).isin(list(heavy))
    num_salts = F.when(is_skewed, SALTS_PER_PARTITION * num_partitions).otherwise(1)
    salted_left = left_df.withColumn(
        "salt", F.pmod(F.xxhash64(F.spark_partition_id(), "*"), num_salts)
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_right = right_df.filter(F.isnotnull(key)).withColumn(
        "salt", exploded_salts
    )
    return salted_left.join(replicated_right, [key, "salt"], how).drop("salt")


def filter_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi-join to materialized, distinct ``keys``; their count only selects the join strategy."""
    if keys.count() <= MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(keys), key, "left_semi")
    return salted_join(df, keys, key, "left_semi")
