"""Streaming jobs that maintain record-level tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.operators.indications import INDICATION_COLUMNS, INDICATION_SCHEMA
from cohortspark.operators.ordering import latest_version
from cohortspark.plans.study import EVENT_TABLES
from cohortspark.runtime import resolve_output_folder
from cohortspark.sources.filesystem import child_path
from cohortspark.sources.stored_table import StoredTable
from cohortspark.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_stream,
)
from cohortspark.streaming.study import create_streaming_study

# Matches the sort order of the stored files, so one sort serves both deduplication and the write.
RECORD_KEYS = ["diagnosisid", "site"]
CURRENT_DIAGNOSIS_SCHEMA = """
    site string, diagnosisid bigint, syn_pt_id string, admit_date date, dx string,
    dx_source string, loaded_at timestamp"""


def stream_indications(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    folder: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Insert deduplicated indications into a table partitioned by site as source rows arrive.

    Duplicates are ignored however late they arrive. A corrected record adds a new indication
    without replacing the original.
    """
    folder = resolve_output_folder(spark, folder)
    table_name = "distinct_indications"
    table = StoredTable(
        spark,
        child_path(folder, table_name),
        INDICATION_SCHEMA,
        INDICATION_COLUMNS,
        partition_by=["site"],
        sort_by="index_date",
    )
    indications_stream = create_streaming_study(
        spark, data_dir, design, pace, *EVENT_TABLES
    ).indications()
    run_stream(
        indications_stream,
        lambda batch_df, batch_label: table.insert_new(batch_label, batch_df),
        folder,
        table_name,
        pace,
    )
    return table.read()


def stream_diagnosis_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    folder: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert the latest version of each diagnosis record, regardless of arrival order.

    Records are keyed by ``site`` and ``diagnosisid``. The most recently loaded version is kept.
    """
    folder = resolve_output_folder(spark, folder)
    table_name = "current_diagnosis"
    table = StoredTable(
        spark,
        child_path(folder, table_name),
        CURRENT_DIAGNOSIS_SCHEMA,
        RECORD_KEYS,
        combine=lambda versions_df: latest_version(versions_df, RECORD_KEYS),
        sort_by="diagnosisid",
    )
    diagnosis_stream = create_streaming_study(
        spark, data_dir, design, pace, "diagnosis"
    ).tables["diagnosis"]
    versions_stream = diagnosis_stream.select(table.schema.names)
    run_stream(
        versions_stream,
        lambda batch_df, batch_label: table.merge(batch_label, batch_df),
        folder,
        table_name,
        pace,
    )
    return table.read()
