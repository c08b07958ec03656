"""Streaming jobs that monitor testing and treatment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.functions.codes import is_positive_result
from cohortspark.functions.dates import week_start
from cohortspark.operators.indications import get_test_codes, is_negative_lab
from cohortspark.operators.lookups import filter_by_codes
from cohortspark.operators.timelines import match_tests_to_treatments
from cohortspark.runtime import materialize, resolve_output_folder
from cohortspark.sources.filesystem import child_path
from cohortspark.sources.stored_table import StoredTable
from cohortspark.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_stream,
)
from cohortspark.streaming.study import create_streaming_study
from cohortspark.vocabulary import LAB, PATIENT_KEY, PAXLOVID

# Keys start with the date, so a batch of recent rows only has to read a few stored key ranges.
WEEK_KEYS = ["week_start", "site"]
COUNT_COLUMNS = ["tests", "positives"]
WEEK_SCHEMA = (
    "site string, week_start date, tests bigint, positives bigint, positivity double"
)
COUNTED_RESULT_KEYS = [*WEEK_KEYS, "lab_result_cm_id", "tally"]
COUNTED_RESULT_SCHEMA = (
    "site string, week_start date, lab_result_cm_id bigint, tally string"
)

EVENT_KEYS = ["index_date", PATIENT_KEY, "index_type"]
EVENT_SCHEMA = f"{PATIENT_KEY} string, index_type string, index_date date"
MATCH_KEYS = ["test_date", PATIENT_KEY, "treatment_date"]
MATCH_SCHEMA = (
    f"{PATIENT_KEY} string, test_date date, treatment_date date, days_to_treatment int"
)


def stream_weekly_positivity(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    test_types: Sequence[str] = ("Ag", "PCR"),
    folder: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain weekly test counts and positivity rates by site. Late results update their own week.

    A result increments each counter only the first time it qualifies. Each micro-batch can
    therefore add its deltas to the stored totals without recomputing any week from scratch.
    """
    folder = resolve_output_folder(spark, folder)
    table_name = "weekly_positivity"
    weekly_table = StoredTable(
        spark, child_path(folder, table_name), WEEK_SCHEMA, WEEK_KEYS
    )
    counted_results_table = StoredTable(
        spark,
        child_path(folder, f"{table_name}_counted"),
        COUNTED_RESULT_SCHEMA,
        COUNTED_RESULT_KEYS,
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        new_results_by_week = counted_results_table.insert_new(
            batch_label, batch_df
        ).groupBy(WEEK_KEYS)
        deltas_df = materialize(
            new_results_by_week.agg(
                *(
                    F.count_if(F.col("tally") == name).alias(name)
                    for name in COUNT_COLUMNS
                )
            )
        )
        totals_df = (
            deltas_df.unionByName(weekly_table.lookup(deltas_df).drop("positivity"))
            .groupBy(WEEK_KEYS)
            .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
        )
        weekly_table.merge(
            batch_label,
            totals_df.withColumn("positivity", F.col("positives") / F.col("tests")),
        )

    tables = create_streaming_study(
        spark, data_dir, design, pace, "lab_result_cm"
    ).tables
    test_codes = get_test_codes(tables["covid_tests"], test_types)
    counter_names = F.when(is_positive_result(), F.lit(COUNT_COLUMNS)).otherwise(
        F.lit(["tests"])
    )
    results_stream = (
        filter_by_codes(
            tables["lab_result_cm"].dropna(subset="result_date"),
            "lab_loinc",
            test_codes,
        )
        .withColumn("week_start", week_start("result_date"))
        .withColumn("tally", F.explode(counter_names))
    )
    run_stream(
        results_stream.select(COUNTED_RESULT_KEYS),
        write_batch,
        folder,
        table_name,
        pace,
    )
    return weekly_table.read()


def stream_test_to_treatment(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    max_days: int = 5,
    folder: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Match positive tests to Paxlovid prescriptions that start up to ``max_days`` later.

    Events may arrive in any order. Test and treatment dates are persisted, and only those within
    ``max_days`` of an event in the current micro-batch are matched again.
    """
    folder = resolve_output_folder(spark, folder)
    table_name = "test_to_treatment"
    matches_table = StoredTable(
        spark, child_path(folder, table_name), MATCH_SCHEMA, MATCH_KEYS
    )
    events_table = StoredTable(
        spark, child_path(folder, f"{table_name}_days"), EVENT_SCHEMA, EVENT_KEYS
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        incoming_df = materialize(batch_df.distinct())
        day_offset = F.explode(F.sequence(F.lit(-max_days), F.lit(max_days)))
        lookup_keys_df = incoming_df.withColumn("shift", day_offset).select(
            PATIENT_KEY, F.date_add("index_date", "shift").alias("index_date")
        )
        candidates_df = incoming_df.unionByName(events_table.lookup(lookup_keys_df))
        is_test = F.col("index_type") == LAB
        tests_df = candidates_df.filter(is_test)
        treatments_df = candidates_df.filter(~is_test)
        matches_table.insert_new(
            batch_label, match_tests_to_treatments(tests_df, treatments_df, max_days)
        )
        events_table.insert_new(batch_label, incoming_df)

    study = create_streaming_study(
        spark, data_dir, design, pace, "lab_result_cm", "prescribing"
    )
    indications_stream = study.indications([LAB, PAXLOVID])
    events_stream = (
        indications_stream.filter(~is_negative_lab()).select(EVENT_KEYS).dropna()
    )
    run_stream(events_stream, write_batch, folder, table_name, pace)
    return matches_table.read()
