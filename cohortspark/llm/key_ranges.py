"""Range partitioning that colocates rows adjacent in key order, without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.expressions import array_literal
from cohortspark.runtime import materialize

RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 16


def partition_by_key_range(
    df: DataFrame, keys: DataFrame, key: str, reach: int = 1
) -> DataFrame:
    """Partition rows into balanced ranges of ``key`` that overlap by ``reach`` keys on each side.

    Adds ``key_range`` and ``is_borrowed``, which flags overlap rows copied from an adjacent range.
    When a range is sorted by ``key``, every other row has the same neighbors as in a global sort.
    Runs of similar keys, such as the URLs of one host, are split like any others. Sampling only
    determines the range boundaries, whose number scales with ``spark.sql.shuffle.partitions``.

    Args:
        keys: The non-null ``key`` column of ``df``, from whichever source is cheapest to read.
    """
    if not 1 <= reach <= SAMPLES_PER_RANGE:
        raise ValueError(f"reach must be from 1 to {SAMPLES_PER_RANGE}")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    boundaries = _compute_range_boundaries(
        keys, key, RANGES_PER_PARTITION * num_partitions
    )
    range_id = _search_sorted(
        F.col(key), boundaries, keys.schema[key].dataType.simpleString()
    )
    # One row per range, so it is small enough to broadcast.
    overlap_bounds = F.broadcast(
        materialize(
            _compute_overlap_bounds(
                keys.select(key, range_id.alias("home")), key, reach
            )
        )
    )
    primary_range = F.col("home")
    target_ranges = F.array(
        primary_range,
        F.when(
            (F.col(key) <= F.col("low_margin")) & (primary_range > 0), primary_range - 1
        ),
        F.when(
            (F.col(key) >= F.col("high_margin")) & (primary_range < len(boundaries)),
            primary_range + 1,
        ),
    )
    return (
        df.withColumn("home", range_id)
        .join(overlap_bounds, "home", "left")
        .withColumn("key_range", F.explode(F.array_compact(target_ranges)))
        .select(
            *df.columns,
            "key_range",
            (F.col("key_range") != primary_range).alias("is_borrowed"),
        )
        .repartition(num_partitions, "key_range")
    )


def key_range_id(keys: DataFrame, key: str) -> Column:
    """Return each row's range id after splitting the non-null ``keys`` into balanced ranges."""
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    boundaries = _compute_range_boundaries(
        keys, key, RANGES_PER_PARTITION * num_partitions
    )
    return _search_sorted(
        F.col(key), boundaries, keys.schema[key].dataType.simpleString()
    )


def _compute_range_boundaries(keys: DataFrame, key: str, num_ranges: int) -> list:
    """Return the lower bound of every range except the first.

    The boundaries leave at least ``SAMPLES_PER_RANGE`` distinct keys in each range.
    """
    sampled_rows = (
        keys.select(key)
        .orderBy(F.xxhash64(key))
        .limit(num_ranges * SAMPLES_PER_RANGE)
        .collect()
    )
    sample = sorted({value for (value,) in sampled_rows})
    return sample[
        SAMPLES_PER_RANGE : len(sample) - SAMPLES_PER_RANGE + 1 : SAMPLES_PER_RANGE
    ]


def _search_sorted(value: Column, boundaries: list, element_type: str) -> Column:
    """Count the sorted ``boundaries`` less than or equal to ``value``, using binary search."""
    boundary_array = array_literal(boundaries, element_type)
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))], "int"
    )

    def advance(rank: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, rank + step - 1) <= value, rank + step
        ).otherwise(rank)

    return F.aggregate(steps, F.lit(0), advance)


def _compute_overlap_bounds(
    keys_with_range: DataFrame, key: str, reach: int
) -> DataFrame:
    """Return the ``reach``-th smallest and largest distinct key of each range."""
    range_window = Window.partitionBy("home")
    ranked = keys_with_range.withColumn(
        "rank", F.dense_rank().over(range_window.orderBy(key))
    )
    ranked = ranked.withColumn(
        "keys_after", F.max("rank").over(range_window) - F.col("rank")
    )
    return ranked.groupBy("home").agg(
        F.max(F.when(F.col("rank") <= reach, F.col(key))).alias("low_margin"),
        F.min(F.when(F.col("keys_after") < reach, F.col(key))).alias("high_margin"),
    )
