"""Streaming jobs that maintain the cohort and its outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.operators import onsets
from cohortspark.operators.changes import FINDING_KEYS, FINDING_SCHEMA
from cohortspark.operators.indications import INDICATION_SCHEMA
from cohortspark.operators.lookups import tag_categories
from cohortspark.plans.study import Study
from cohortspark.runtime import materialize, resolve_output_folder
from cohortspark.sources.filesystem import child_path
from cohortspark.sources.stored_table import StoredTable
from cohortspark.sources.tables import TableInput
from cohortspark.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_stream,
)
from cohortspark.streaming.study import create_streaming_study
from cohortspark.vocabulary import CATEGORY_COL, PATIENT_KEY

INDEX_DATE_SCHEMA = f"{PATIENT_KEY} string, index_date date"
FIRST_OCCURRENCE_SCHEMA = (
    f"{PATIENT_KEY} string, {CATEGORY_COL} string, first_offset int, first_date date"
)


def stream_index_event(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    folder: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the cohort and its index events as tests and diagnoses arrive, including late data.

    Runs the batch job's aggregation on the stream. Spark keeps a few values per patient as state
    and emits the qualifying patients updated by each micro-batch.
    """
    folder = resolve_output_folder(spark, folder)
    table_name = "index_events"
    table = StoredTable(
        spark, child_path(folder, table_name), INDICATION_SCHEMA, [PATIENT_KEY]
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        # Spark commits a batch's state when it is computed, so compute it once, even on replay.
        table.merge(batch_label, materialize(batch_df))

    index_stream = create_streaming_study(
        spark, data_dir, design, pace, *design.index_tables
    ).index
    run_stream(index_stream, write_batch, folder, table_name, pace, "update")
    return table.read()


def stream_incident_conditions(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    index: TableInput = None,
    folder: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain each patient's incident conditions, retracting any that late data shows pre-existed.

    A state table holds the first occurrence of every category, including pre-existing ones, so a
    retracted finding is never reinserted. Its offsets depend on the index dates, so those are
    frozen when the stream first starts. They come from ``index`` if given, and otherwise from the
    source tables at that time.
    """
    folder = resolve_output_folder(spark, folder)
    table_name = "new_conditions"
    static_study = Study(spark, data_dir, design, index=index)
    cohort_table = StoredTable(
        spark,
        child_path(folder, f"{table_name}_cohort"),
        INDEX_DATE_SCHEMA,
        [PATIENT_KEY],
    )
    cohort_table.merge("start", static_study.index)
    findings_table = StoredTable(
        spark, child_path(folder, table_name), FINDING_SCHEMA, FINDING_KEYS
    )
    first_occurrences_table = StoredTable(
        spark,
        child_path(folder, f"{table_name}_firsts"),
        FIRST_OCCURRENCE_SCHEMA,
        FINDING_KEYS,
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        event_days_df = materialize(
            onsets.get_distinct_event_days(batch_df, CATEGORY_COL)
        )
        aligned_df = onsets.align_event_days_to_index(
            event_days_df,
            cohort_table.lookup(event_days_df.select(PATIENT_KEY).distinct()),
            CATEGORY_COL,
        )
        incoming_df = materialize(
            onsets.first_occurrences(aligned_df, window=design.window)
        )
        updated_df = materialize(
            _get_earliest_occurrences(
                incoming_df.unionByName(first_occurrences_table.lookup(incoming_df))
            )
        )
        findings_table.merge(
            batch_label,
            onsets.get_new_onsets(updated_df),
            updated_df.filter(F.col("first_offset") < 0),
        )
        first_occurrences_table.merge(batch_label, updated_df)

    history_stream = create_streaming_study(
        spark, data_dir, design, pace, "diagnosis"
    ).history
    tagged_stream = tag_categories(history_stream, static_study.definition)
    run_stream(
        tagged_stream.select(PATIENT_KEY, CATEGORY_COL, "admit_date"),
        write_batch,
        folder,
        table_name,
        pace,
    )
    return findings_table.read()


def _get_earliest_occurrences(occurrences_df: DataFrame) -> DataFrame:
    min_aggs = (F.min(name).alias(name) for name in ("first_offset", "first_date"))
    return occurrences_df.groupBy(FINDING_KEYS).agg(*min_aggs)
