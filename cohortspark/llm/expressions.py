"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_CHAR = r"[^\x20\x09-\x0D]"


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace; null gives an empty array."""
    # Splitting on a single character bypasses the regex engine, and the replace has few matches.
    normalized = F.regexp_replace(text_or_empty(text), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(normalized, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often ``body`` uses it.

    Spark does not eliminate common subexpressions inside higher-order functions, and predicate
    pushdown inlines aliased columns into them. Either would recompute a whole array per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same name."""
    temp_name = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_name, struct)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)
