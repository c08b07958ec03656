"""Tests for streaming jobs with incremental input, out-of-order events and restarts."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from cohortspark.jobs import discover_jobs
from cohortspark.plans.cohorts import covid_index_event
from cohortspark.plans.study import EVENT_TABLES
from cohortspark.sources.filesystem import HadoopPath
from cohortspark.streaming.cohort import stream_incident_conditions, stream_index_event
from cohortspark.streaming.runner import StreamOptions
from cohortspark.streaming.surveillance import (
    stream_test_to_treatment,
    stream_weekly_positivity,
)
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    DatasetBuilder,
    assert_tables_equal,
    day,
    expected,
    sorted_rows,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
ONE_FILE_PER_TRIGGER = StreamOptions(source_options={"maxFilesPerTrigger": 1})


def write_overlapping_batches(output_dir, num_batches):
    """Write the edge-case events in overlapping batches, yielding the data directory after each."""
    builder = generate_edge_case_tables()
    events = {name: list(builder.rows[name]) for name in EVENT_TABLES}
    for batch_index in range(num_batches):
        for name, rows in events.items():
            builder.rows[name] = rows[batch_index::num_batches] + rows[:40]
        yield builder.write(output_dir)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_each_run_processes_all_available_data(
    spark, awkward_dir, tmp_path, folder, name
):
    has_fixed_index = name == "stream_incident_conditions"
    job_kwargs = (
        {"index": covid_index_event(spark, awkward_dir)} if has_fixed_index else {}
    )
    for data_dir in write_overlapping_batches(tmp_path, 3):
        result_df = STREAMING_JOBS[name](spark, data_dir, folder=folder, **job_kwargs)
        if not has_fixed_index:
            assert_tables_equal(result_df, expected(data_dir, name))
    assert_tables_equal(result_df, expected(awkward_dir, name))


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_failure_after_every_commit_causes_no_data_loss_or_duplicates(
    spark, tmp_path, folder, monkeypatch, name
):
    *_, data_dir = write_overlapping_batches(tmp_path, 2)
    original_create, failures = HadoopPath.create, []

    def create_then_fail(path, text=""):
        original_create(path, text)
        failures.append(path)
        raise ConnectionAbortedError("stopped")

    monkeypatch.setattr(HadoopPath, "create", create_then_fail)
    for _ in range(8):
        try:
            result_df = STREAMING_JOBS[name](
                spark, data_dir, folder=folder, pace=ONE_FILE_PER_TRIGGER
            )
            break
        except (StreamingQueryException, ConnectionAbortedError) as error:
            assert "stopped" in str(error)
    assert len(failures) >= 2
    assert_tables_equal(result_df, expected(data_dir, name))


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_missing_source_table_raises_instead_of_idling(spark, tmp_path, name):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        STREAMING_JOBS[name](spark, str(tmp_path))


def test_stream_recovers_from_lost_checkpoint(spark, tmp_path, folder):
    batches = write_overlapping_batches(tmp_path, 2)
    stream_weekly_positivity(spark, next(batches), folder=folder)
    restored_dir = shutil.copytree(
        folder, f"{folder}_restored", ignore=shutil.ignore_patterns("*_progress")
    )
    weekly_df = stream_weekly_positivity(spark, next(batches), folder=restored_dir)
    assert_tables_equal(weekly_df, expected(tmp_path, "stream_weekly_positivity"))


def test_reads_tables_partitioned_by_site(spark, small_dir, tmp_path):
    for name in (*EVENT_TABLES, "covid_tests"):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        partition_cols = [column for column in df.columns if column == "site"]
        df.write.parquet(f"{tmp_path}/{name}.parquet", partitionBy=partition_cols)
    for job in (covid_index_event, stream_index_event):
        assert_tables_equal(
            job(spark, str(tmp_path)), expected(small_dir, "covid_index_event")
        )


def test_patient_qualifies_across_batches(spark, tmp_path, folder):
    builder = DatasetBuilder().with_lookups()

    def add_visit_and_run(offset):
        data_dir = builder.diagnose("1", offset, "U07.1", enc_type="AV").write(tmp_path)
        return sorted_rows(
            stream_index_event(spark, data_dir, folder=folder), "index_date"
        )

    assert add_visit_and_run(10) == []
    assert add_visit_and_run(20) == [(day(10),)]
    assert add_visit_and_run(-300) == [(day(-300),)]
    assert list(
        Path(folder).glob("index_events_progress/state/**/*.changelog")
    ), "RocksDB is used"


def test_late_diagnoses_update_then_retract_incident_condition(spark, tmp_path, folder):
    builder = DatasetBuilder().with_lookups().test("1")

    def add_fever_and_run(offset):
        data_dir = builder.diagnose("1", offset).write(tmp_path)
        return sorted_rows(
            stream_incident_conditions(spark, data_dir, folder=folder), "days_incidence"
        )

    assert [add_fever_and_run(offset) for offset in (90, 40, -8, 35)] == [
        [(90,)],
        [(40,)],
        [],
        [],
    ]


def test_corrected_lab_result_is_counted_once(spark, tmp_path, folder):
    builder = DatasetBuilder().with_lookups().test("2", result="NEGATIVE")

    def add_result_and_run(result):
        data_dir = builder.test("1", result=result, lab_result_cm_id=99).write(tmp_path)
        return sorted_rows(
            stream_weekly_positivity(spark, data_dir, folder=folder),
            "tests",
            "positives",
        )

    assert [
        add_result_and_run(result) for result in ("NEGATIVE", "DETECTED", "POSITIVE")
    ] == [[(2, 0)], [(2, 1)], [(2, 1)]]


def test_treatment_is_joined_to_late_arriving_lab_test(spark, tmp_path, folder):
    builder = (
        DatasetBuilder()
        .with_lookups()
        .prescribe("1", 5)
        .prescribe("1", 6)
        .prescribe("2", 700)
    )
    assert stream_test_to_treatment(
        spark, builder.write(tmp_path), folder=folder
    ).isEmpty()
    matched_df = stream_test_to_treatment(
        spark, builder.test("1").write(tmp_path), folder=folder
    )
    assert sorted_rows(matched_df) == [("s_1", day(0), day(5), 5)]
