"""Parquet and CSV readers and writers configured to round-trip values consistently."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.values import fill_null, quoted
from cohortspark.runtime import with_defaults

log = logging.getLogger(__name__)

PARQUET, CSV = "parquet", "csv"

# RFC 4180 quoting, preserving whitespace and microsecond precision.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable (one task reads each file), so limit their size.
CSV_ROWS_PER_FILE = 1_000_000

# Each open Parquet writer buffers its dictionaries and one compressed row group in memory.
MAX_OPEN_FILES_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 32


def resolve_format(name: str) -> str:
    """Return CSV if ``name`` is ``csv`` (case-insensitive), otherwise Parquet."""
    if name.lower() not in (PARQUET, CSV):
        log.warning("Unknown format %r; using Parquet", name)
    return CSV if name.lower() == CSV else PARQUET


def writer(rows: DataFrame, file_format: str = PARQUET) -> DataFrameWriter:
    """Create a writer for the given format.

    CSV cannot distinguish empty strings from nulls, so both are written as null.
    """
    if resolve_format(file_format) == PARQUET:
        return rows.write.format(PARQUET).option("compression", "zstd")
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    normalized_df = rows.withColumns(
        {name: F.nullif(quoted(name), F.lit("")) for name in string_columns}
    )
    return normalized_df.write.format(CSV).options(
        maxRecordsPerFile=CSV_ROWS_PER_FILE, **CSV_OPTIONS
    )


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str],
    folders: int,
    overwrite_mode: str,
) -> None:
    """Write output partitioned by ``partition_by`` without buffering a task's entire input.

    By default, Spark sorts each task's uncompressed input by the partition columns. Concurrent
    writers avoid that sort by streaming rows to one open file per partition. If the partition
    count exceeds the writer limit, the rows are first rebalanced by the partition columns into
    evenly sized tasks, splitting large partitions across several tasks.

    Args:
        folders: Upper bound on the number of output partitions. Only affects the write strategy.
        overwrite_mode: ``static`` replaces all existing partitions; ``dynamic`` replaces only
            those that receive rows.
    """
    spark = rows.sparkSession
    with with_defaults(
        spark, {MAX_OPEN_FILES_CONF_KEY: str(MAX_OPEN_FILES)} if partition_by else {}
    ):
        if folders > max(1, int(spark.conf.get(MAX_OPEN_FILES_CONF_KEY))):
            rows = rows.hint("rebalance", *partition_by)
        df_writer = writer(rows, file_format).option(
            "partitionOverwriteMode", overwrite_mode
        )
        df_writer.save(path, mode="overwrite", partitionBy=list(partition_by))


def create_reader(spark: SparkSession, file_format: str = PARQUET) -> DataFrameReader:
    """Create a reader for the given format. Without a schema, CSV columns are read as strings."""
    if resolve_format(file_format) == PARQUET:
        return spark.read.format(PARQUET)
    return spark.read.format(CSV).options(multiLine="true", **CSV_OPTIONS)


def restore_empty_site_name(rows: DataFrame) -> DataFrame:
    """Restore empty site names, which Spark stores as null when partitioning by site."""
    return rows.withColumn("site", fill_null("site", ""))
