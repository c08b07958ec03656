"""Build a study whose event tables are streaming DataFrames."""

from dataclasses import replace

from pyspark.sql import SparkSession

from cohortspark.design import StudyDesign
from cohortspark.plans.study import Study
from cohortspark.sources.tables import LOOKUP_SCHEMAS, Tables
from cohortspark.streaming.runner import StreamOptions


def create_streaming_study(
    spark: SparkSession,
    data_dir: str,
    design: StudyDesign,
    options: StreamOptions,
    *table_names: str
) -> Study:
    """Create a study that reads the given tables as streams. Lookup tables remain static."""
    tables = Tables(spark, data_dir)
    streams = {
        name: tables.stream(name, options.source_options) for name in table_names
    }
    lookup_paths = {
        name: path for name, path in design.inputs.items() if name in LOOKUP_SCHEMAS
    }
    return Study(spark, data_dir, replace(design, inputs=lookup_paths), **streams)
