"""Tests that no task buffers all of its input rows, regardless of partition size."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortspark.operators.ordering import latest_version
from cohortspark.plans.extraction import multi_site_extract
from cohortspark.plans.quality import diagnosis_quarantine
from cohortspark.runtime import with_defaults
from cohortspark.sources import stored_table
from cohortspark.sources.files import save_table
from cohortspark.sources.site_dataset import SiteDataset
from cohortspark.sources.stored_table import StoredTable
from cohortspark.streaming.records import stream_diagnosis_upsert
from tests.support import DatasetBuilder, assert_tables_equal, expected, task_metrics

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
NUM_DIAGNOSES = 600


@pytest.fixture
def mixed_dir(tmp_path):
    """Write one synthetic diagnosis file that interleaves sites and valid and malformed codes."""
    builder = DatasetBuilder()
    for i in range(NUM_DIAGNOSES):
        builder.diagnose(str(i), 0, ("R50.9", "r50")[i % 2], site=f"s{i % 3}")
    return builder.write(tmp_path / "delivery")


def rows_written(task):
    return task["Output Metrics"]["Records Written"]


def memory(task):
    return max(task["Peak Execution Memory"], task["Peak On Heap Execution Memory"])


def test_extract_writes_site_partitions_without_buffering(spark, mixed_dir, tmp_path):
    with task_metrics(spark, tmp_path) as tasks:
        saved_df = multi_site_extract(spark, mixed_dir)
    assert [memory(task) for task in tasks if rows_written(task) == NUM_DIAGNOSES] == [
        0
    ]
    assert_tables_equal(saved_df, expected(mixed_dir, "multi_site_extract"))
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_write_coalesces_small_sites_and_splits_skewed_site(
    spark, folder, configure, file_format
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k"})
    site_expr = "concat('s', if(id % 2 = 0, 0, id % 101)) AS site"
    df = spark.range(16_000, numPartitions=8).selectExpr(
        site_expr, "md5(string(id)) AS value"
    )
    dataset = SiteDataset(spark, f"{folder}/rows", file_format)
    dataset.replace_sites(df, [f"s{i}" for i in range(101)])
    assert len(list(Path(dataset.path).glob("site=*/part-*"))) < 2 * 101
    assert len(list(Path(dataset.path).glob("site=s0/part-*"))) > 1
    assert_tables_equal(dataset.read(), df)


def test_config_default_stays_set_until_last_context_exits(spark):
    first_context, second_context = (
        with_defaults(spark, {MAX_FILE_WRITERS_KEY: "5"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "5"
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None


def test_config_default_does_not_override_session_setting(spark):
    other_session = spark.newSession()
    other_session.conf.set(MAX_FILE_WRITERS_KEY, "2")
    with with_defaults(spark, {MAX_FILE_WRITERS_KEY: "5"}), with_defaults(
        other_session, {MAX_FILE_WRITERS_KEY: "5"}
    ):
        assert other_session.conf.get(MAX_FILE_WRITERS_KEY) == "2"
    assert other_session.conf.get(MAX_FILE_WRITERS_KEY) == "2"


def test_quarantine_writes_both_outputs_without_buffering(spark, mixed_dir, tmp_path):
    with task_metrics(spark, tmp_path) as tasks:
        quarantined_df = diagnosis_quarantine(spark, mixed_dir)
    assert [memory(task) for task in tasks if rows_written(task) == NUM_DIAGNOSES] == [
        0
    ]
    assert_tables_equal(quarantined_df, expected(mixed_dir, "diagnosis_quarantine"))


def test_table_with_many_partitions_writes_one_file_per_partition(spark, folder):
    df = spark.range(4_000, numPartitions=8).selectExpr(
        "id", "id % 2 AS odd", "id % 25 AS part"
    )
    saved_df = save_table(df, folder, "rows", partition_by=["odd", "part"])
    assert len(list(Path(folder, "rows").glob("odd=*/part=*/part-*"))) == 50
    assert_tables_equal(saved_df, df)


@pytest.fixture
def latest(spark, folder, monkeypatch):
    """Return a table that keeps the latest version per key, with size thresholds of 50,000 rows."""
    monkeypatch.setattr(stored_table, "ROWS_PER_TASK", 50_000)
    monkeypatch.setattr(stored_table, "MAX_BROADCAST_KEYS", 50_000)
    combine = partial(latest_version, keys=["id"], version="version")
    return StoredTable(
        spark, folder, "id long, version long, note string", ["id"], combine=combine
    )


def test_merge_read_and_compact_never_sort_entire_input_partition(
    spark, latest, tmp_path
):
    single_partition_df = spark.range(900_000, numPartitions=1)
    df = single_partition_df.selectExpr(
        "id * 7 % 900000 AS id", "lpad(string(id), 300) AS note"
    )
    with task_metrics(spark, tmp_path) as full_sort_tasks:
        df.sortWithinPartitions(F.desc("id")).write.format("noop").mode("append").save()
    with task_metrics(spark, tmp_path) as tasks:
        for version in (2, 1):
            latest.merge(str(version), df.withColumn("version", F.lit(version)))
        assert latest.read().agg(F.count("*"), F.min("version")).first() == (900_000, 2)
        latest.compact()
    assert max(map(memory, tasks)) < max(map(memory, full_sort_tasks)) / 2
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 100_000
    )


def test_merge_does_not_shuffle_all_versions_of_hot_key_to_one_task(
    spark, latest, tmp_path
):
    key_expr = "if(id % 3 = 0, 0, if(id % 3 = 1, NULL, id)) AS id"
    df = spark.range(300_000, numPartitions=6).selectExpr(
        key_expr, "id AS version", "'x' AS note"
    )
    with task_metrics(spark, tmp_path) as tasks:
        latest.merge("first", df)
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 50_000
    )
    assert_tables_equal(latest.read(), latest.combine(df))


def test_upsert_splits_large_batch_evenly_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "ROWS_PER_TASK", 50)
    builder = DatasetBuilder()
    for i in range(NUM_DIAGNOSES):
        builder.diagnose(str(i), 0, site=f"s{i % 3}", diagnosisid=i % 100)
    data_dir = builder.write(tmp_path / "delivery")
    with task_metrics(spark, tmp_path) as tasks:
        upserted_df = stream_diagnosis_upsert(spark, data_dir)
    assert max(map(rows_written, tasks)) <= 50
    assert_tables_equal(upserted_df, expected(data_dir, "stream_diagnosis_upsert"))
