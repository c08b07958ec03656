"""Save result tables, and load previously saved or manually maintained tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortspark.sources import formats
from cohortspark.sources.filesystem import (
    HadoopPath,
    child_path,
    mark_as_managed_output,
)
from cohortspark.sources.site_dataset import MANIFEST_DIR, SiteDataset


def save_table(
    df: DataFrame,
    output_dir: str,
    name: str,
    file_format: str = formats.PARQUET,
    partition_by: Sequence[str] = (),
    folders: int | None = None,
) -> DataFrame:
    """Write ``df`` to ``output_dir/name``, overwriting any previous result, and read it back.

    ``folders`` is an upper bound on the number of partitions created by ``partition_by`` and only
    affects the write strategy. If omitted, the partitions are counted in an extra pass.
    """
    path = child_path(output_dir, name)
    schema = df.schema.toNullable()
    mark_as_managed_output(df.sparkSession, path)
    if folders is None:
        folders = df.select(*partition_by).distinct().count() if partition_by else 1
    formats.overwrite_partitions(df, path, file_format, partition_by, folders, "static")
    saved_df = (
        formats.create_reader(df.sparkSession, file_format).schema(schema).load(path)
    )
    return (
        formats.restore_empty_site_name(saved_df)
        if "site" in partition_by
        else saved_df
    ).to(schema)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a site extract, or any Parquet or CSV file or directory.

    CSV schemas are never inferred, since that would turn a code such as ``01`` into a number.
    Extracts use their saved schema; other CSVs are read as strings for ``conform`` to cast.
    """
    if MANIFEST_DIR in HadoopPath(spark, path).names():
        return SiteDataset(spark, path).read()
    files = (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup="true")
        .inputFiles()
    )
    is_csv = any(name.lower().endswith((".csv", ".csv.gz")) for name in files)
    return formats.create_reader(
        spark, formats.CSV if is_csv else formats.PARQUET
    ).load(path)
