"""Helpers for applying Python functions to partitions in size-bounded Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortspark.llm.expressions import unique_column_name
from cohortspark.runtime import to_struct_type

BATCH_BYTES = 4 << 20
# Approximate memory overhead of a Python object, excluding its payload.
VALUE_BYTES = 40


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform`` as tuples, using Arrow for transfer."""
    spark_schema = to_struct_type(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batch_rows(transform(iter_rows(batches))):
            yield _to_record_batch(rows, arrow_schema)

    return _with_positional_names(df).mapInArrow(process_partition, spark_schema)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Iterable[tuple]],
    input_cols: Sequence[Column],
    schema: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in ``schema``, overwriting any with the same names.

    ``compute`` is called per batch with one list per input column, and returns one tuple per row.
    """
    spark_schema = to_struct_type(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    input_names = [
        unique_column_name(df, f"argument{i}") for i in range(len(input_cols))
    ]
    input_df = df.withColumns(dict(zip(input_names, input_cols))).drop(
        *spark_schema.names, *drop
    )
    output_schema = StructType(
        input_df.schema.fields[: -len(input_names)] + spark_schema.fields
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            passthrough, inputs = (
                batch.columns[: -len(input_names)],
                batch.columns[-len(input_names) :],
            )
            computed = _to_record_batch(
                compute(*(column.to_pylist() for column in inputs)), arrow_schema
            )
            yield pa.record_batch(passthrough + computed.columns, output_schema.names)

    return _with_positional_names(input_df).mapInArrow(process_partition, output_schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting a few megabytes at a time."""
    for batch in _slice_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batch_rows(
    rows: Iterable[tuple], max_bytes: int = BATCH_BYTES
) -> Iterator[list[tuple]]:
    """Batch consecutive rows, flushing whenever the estimated size reaches ``max_bytes``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(map(_estimate_size, row))
        if size >= max_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def broadcast_helper(spark: SparkSession, helper: object) -> Broadcast:
    """Broadcast a fixed-size helper object; each Python worker reuses it and its caches."""
    return spark.sparkContext.broadcast(_PickleByValue(helper))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class _PickleByValue:
    """Wrapper that unpickles to the wrapped object, even where this package is not installed."""

    def __init__(self, wrapped: object):
        self._pickled = cloudpickle.dumps(wrapped)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)


def _with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns by position, since ``mapInArrow`` rejects duplicate or dotted names."""
    return df.toDF(*(f"column{i}" for i in range(len(df.columns))))


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_rows = max(1, batch.num_rows * BATCH_BYTES // max(batch.nbytes, 1))
        yield from (
            batch.slice(start, slice_rows)
            for start in range(0, batch.num_rows, slice_rows)
        )


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array(values, dtype) for values, dtype in zip(zip(*rows), schema.types)
    ]
    return pa.record_batch(columns, schema=schema)


def _estimate_size(value: object) -> int:
    if isinstance(value, (bytes, str)):
        return VALUE_BYTES + len(value)
    return VALUE_BYTES * (1 + len(value) if isinstance(value, list) else 1)
