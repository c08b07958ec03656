"""Helpers for selecting texts from a document table and joining results back to their rows.

Rows are keyed by ``doc_id`` and a hash of the text, so offsets computed for one text are never
applied to a different text with the same id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.expressions import text_or_empty, unique_column_name

ROW_KEY = ("doc_id", "text_hash")


def select_keyed_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, ``text`` as UTF-8 bytes, and any ``extra_columns``."""
    return docs.select(
        F.col("doc_id").cast("long"),
        _text_hash().alias("text_hash"),
        text_or_empty().cast("binary").alias("text"),
        *extra_columns,
    )


def join_result_column(
    docs: DataFrame, results: DataFrame, column: str
) -> tuple[DataFrame, str]:
    """Left join ``results[column]`` on the row key; return the DataFrame and new column name."""
    key_name = unique_column_name(docs, "row_key")
    result_name = unique_column_name(docs, column)
    keyed_results = results.select(
        F.struct(*ROW_KEY).alias(key_name), F.col(column).alias(result_name)
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), _text_hash().alias("text_hash")
    )
    return (
        docs.withColumn(key_name, join_key)
        .join(keyed_results, key_name, "left")
        .drop(key_name),
        result_name,
    )


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty())
