"""Synthetic test texts and helpers for building and inspecting DataFrames."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cohortspark.runtime import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words joined by\x1fodd spaces\x85",
    "ÉCOLE École école İ ß 😀 漢字",
    "\n\nlead and trail\n\n",
    "nul\x00inside <|endoftext|> <s> </s> ▁ \\ $1",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, num_words, alphabet="etaoinshrdlu"):
    """Generate random words, so that texts with different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def documents(spark, rows, num_partitions=3):
    """Create a (doc_id, text) DataFrame with the given number of partitions."""
    return create_local_dataframe(
        spark, list(rows), "doc_id long, text string"
    ).repartition(num_partitions)


def with_extra_columns(df, *names):
    """Add string columns whose names may collide with an operator's own columns."""
    return df.withColumns({name: F.lit("extra") for name in (*names, "a.b c")})


def read_stored_rows(data_dir, table, *columns):
    arrow_table = pq.read_table(Path(data_dir, f"{table}.parquet"))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def run_sql_on_documents(data_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, "documents.parquet"))).create_view(
            "documents"
        )
        return connection.sql(query).fetchall()


def sorted_rows(rows):
    """Return rows as tuples in a deterministic, null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))
