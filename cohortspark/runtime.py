"""Spark runtime helpers for checkpointing, bounded collects and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, TimestampType

MAX_CONCURRENT_ACTIONS = 8

# Caps a broadcast at roughly 50 MB, given that the longest keys are about 100 bytes.
MAX_BROADCAST_KEYS = 500_000

# Reference count for temporary defaults: one (session, config key) entry per active caller.
_active_defaults: list[tuple[object, str]] = []
_defaults_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cohortspark-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared scratch directory."""
    return (
        output_dir
        or f"{get_shared_folder(spark).rstrip('/')}/cohortspark-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def collect_distinct_values(df: DataFrame, column: str, limit: int = 10_000) -> list:
    """Return the sorted, distinct, non-null values of a low-cardinality column."""
    distinct_df = df.select(column).dropna().distinct()
    return sorted(
        row[0] for row in collect_at_most(distinct_df, limit, f"values of {column}")
    )


def to_struct_type(schema: str | StructType) -> StructType:
    """Parse a DDL string into a ``StructType``, or return an existing one unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python workers."""
    struct = to_struct_type(schema)
    records = [
        dict(zip(struct.names, map(_localize_timestamp, row, struct), strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run one Spark action per item in a thread pool, so small jobs do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark settings that are not already set on the session.

    With overlapping callers, a setting is unset only when the last caller exits.
    """
    java_session = spark._jsparkSession
    with _defaults_lock:
        applied_keys = [
            key
            for key in settings
            if spark.conf.get(key, None) is None
            or (java_session, key) in _active_defaults
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _active_defaults.append((java_session, key))
    try:
        yield
    finally:
        with _defaults_lock:
            for key in applied_keys:
                _active_defaults.remove((java_session, key))
                if (java_session, key) not in _active_defaults:
                    spark.conf.unset(key)


def _localize_timestamp(value: object, field: StructField) -> object:
    """Attach the local time zone: collected timestamps are naive, and Arrow would assume UTC."""
    return value.astimezone() if value and field.dataType == TimestampType() else value
