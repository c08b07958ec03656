"""Deduplication and row numbering that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.operators.skew import heavy_keys
from cohortspark.runtime import materialize
from cohortspark.vocabulary import PATIENT_KEY

# Random ordering splits each group into 2**10 blocks by the leading bits of each row's hash.
BLOCK_BITS = 10


def build_sort_struct(
    order_by: Sequence[str], payload_cols: Sequence[str] = ()
) -> Column:
    """Build a struct whose minimum is the first row by ``order_by``, ascending with nulls last."""
    keys = [
        field
        for name in order_by
        for field in (F.isnull(name).alias(f"{name}_missing"), name)
    ]
    return F.struct(*keys, *payload_cols)


def get_first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, nulls last; the other columns break ties."""
    payload_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    first_rows = rows.groupBy(*keys).agg(
        F.min(build_sort_struct(order_by, payload_cols)).alias("first")
    )
    return first_rows.select(*keys, "first.*").select(rows.columns)


def latest_version(
    rows: DataFrame, keys: Sequence[str], version: str = "loaded_at"
) -> DataFrame:
    """Return the row with the highest ``version`` for each key."""
    payload_cols = [name for name in rows.columns if name not in (*keys, version)]
    latest_rows = rows.groupBy(*keys).agg(
        F.max(F.struct(version, *payload_cols)).alias("latest")
    )
    return latest_rows.select(*keys, "latest.*").select(rows.columns)


def deduplicate_by_range(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the latest row per key in a large table where most keys have only one version.

    Map-side aggregation would sort each task's entire input while removing almost no rows, so
    the data is range-partitioned first, which also keeps adjacent keys together for better
    compression. Only skewed keys, detected by sampling, are pre-aggregated, because range
    partitioning cannot split a single key.
    """
    key_hash = F.xxhash64(*keys)
    if skewed_hashes := heavy_keys(rows.select(key_hash.alias("digest")), "digest"):
        preaggregated = latest_version(rows.filter(key_hash.isin(skewed_hashes)), keys)
        rows = rows.filter(~key_hash.isin(skewed_hashes)).unionByName(preaggregated)
    # The last key varies most within a partition, so grouping by it first makes the sort cheaper.
    return latest_version(rows.repartitionByRange(*keys), keys[::-1])


def with_random_row_number(
    rows: DataFrame, group_cols: Sequence[str], seed: int, id_col: str = PATIENT_KEY
) -> DataFrame:
    """Add a 1-based ``position`` and ``group_size``, in a deterministic, seeded random order."""
    seeded_hash = F.xxhash64(F.lit(seed), id_col)
    rows_with_block = rows.withColumn(
        "block", F.shiftright(seeded_hash, 64 - BLOCK_BITS)
    )
    return _with_blockwise_row_number(
        rows_with_block, group_cols, [seeded_hash, id_col]
    )


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` and ``group_size``; ``order_by`` must not produce ties."""
    rows_with_block = rows.repartitionByRange(*group_cols, *order_by).withColumn(
        "block", F.spark_partition_id()
    )
    return _with_blockwise_row_number(rows_with_block, group_cols, order_by)


def _with_blockwise_row_number(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence
) -> DataFrame:
    """Number rows within each block, then offset by the sizes of the group's preceding blocks."""
    # Wrapping the group columns in a struct makes the join below null-safe.
    rows = materialize(
        rows.withColumn("group", F.struct(F.lit(True).alias("any"), *group_cols))
    )
    group_window = Window.partitionBy("group")
    block_sizes = rows.groupBy("group", "block").count()
    block_offsets = block_sizes.select(
        "group",
        "block",
        (F.sum("count").over(group_window.orderBy("block")) - F.col("count")).alias(
            "rows_before"
        ),
        F.sum("count").over(group_window).alias("group_size"),
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("group", "block").orderBy(*order_by)
    )
    return (
        rows.withColumn("position", block_row_number)
        .join(block_offsets, ["group", "block"])
        .withColumn("position", F.col("rows_before") + F.col("position"))
        .drop("group", "block", "rows_before")
    )
