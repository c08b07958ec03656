"""Tests for StoredTable and the incremental refresh jobs."""

import random
import shutil
import uuid
from datetime import datetime, timezone
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortspark.operators import skew
from cohortspark.operators.changes import FINDING_KEYS, FINDING_SCHEMA
from cohortspark.operators.ordering import latest_version
from cohortspark.plans import refresh
from cohortspark.runtime import create_local_dataframe
from cohortspark.sources import stored_table
from cohortspark.sources.filesystem import HadoopPath
from cohortspark.sources.stored_table import StoredTable
from tests.support import (
    DatasetBuilder,
    assert_tables_equal,
    expected,
    count_operator_output_rows,
    sorted_rows,
)

SCHEMA = "site string, id int, value string"


@pytest.fixture
def table(spark, folder):
    return StoredTable(spark, folder, SCHEMA, ["site", "id"], partition_by=["site"])


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, SCHEMA)


@pytest.mark.parametrize("broadcast_limit", [0, 500_000])
def test_random_merge_sequence_matches_dict_model(
    table, rows, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(stored_table, "MAX_BROADCAST_KEYS", broadcast_limit)
    monkeypatch.setattr(stored_table, "MAX_OPEN_COMMITS", 3)
    rng, model = random.Random(1), {}
    keys = [(site, record_id) for site in ("01", "") for record_id in (None, 1, 2, 3)]
    for step in map(str, range(14)):
        key_a, key_b, delete_key = rng.sample(keys, 3)
        if rng.random() < 0.4:
            inserted_df = table.insert_new(
                step, rows((*key_a, step), (*key_a, step), (*key_b, step))
            )
            assert (
                set(sorted_rows(inserted_df, "site", "id"))
                == {key_a, key_b} - model.keys()
            )
            model = {key_a: step, key_b: step} | model
        else:
            table.merge(
                step, rows((*key_a, step), (*key_b, step)), rows((*delete_key, None))
            )
            model |= {key_a: step, key_b: step}
            model.pop(delete_key, None)
        assert sorted_rows(table.read()) == sorted_rows(
            rows(*((*key, value) for key, value in model.items()))
        )


def test_replayed_merge_is_idempotent(table, rows):
    inserted_rows = sorted_rows(table.insert_new("first", rows(("a", 1, "old"))))
    table.merge("second", rows(("a", 1, "new")))
    table.merge("second", rows(("a", 1, "other")))
    assert (
        sorted_rows(table.insert_new("first", rows(("a", 2, "other")))) == inserted_rows
    )
    assert (table.version(), sorted_rows(table.read())) == (2, [("a", 1, "new")])


def test_failed_merge_preserves_last_committed_state(table, rows, monkeypatch):
    table.merge("first", rows(("a", 1, "old")))
    update_df = rows(("a", 1, "new"))
    with pytest.raises(PySparkException):
        table.merge(
            "second",
            update_df.repartition(2).withColumn("value", F.raise_error("lost")),
        )
    with monkeypatch.context() as patch:
        patch.setattr(HadoopPath, "create", lambda *_: None)
        table.merge("second", update_df)
    previous_df = table.read()
    assert not table.has("second")
    table.merge("second", update_df)
    assert (sorted_rows(previous_df), sorted_rows(table.read())) == (
        [("a", 1, "old")],
        [("a", 1, "new")],
    )


def test_small_merge_does_not_rewrite_large_table(spark, table, rows, folder):
    large_df = spark.range(50_000).selectExpr(
        "'a' AS site", "int(id) AS id", "md5(string(id)) AS value"
    )
    table.merge("first", large_df)
    table.merge("second", rows(("a", 1, "new")))
    latest_commit_dir = max(Path(folder).glob("commit_id=*"))
    assert spark.read.parquet(str(latest_commit_dir)).count() == 1
    assert table.read().count() == 50_000


def test_older_demographics_never_overwrite_newer_ones(spark, tmp_path, folder):
    def upsert_demographic(year, month, sex):
        loaded_at = datetime(year, month, 1, tzinfo=timezone.utc)
        DatasetBuilder().add(
            "demographic", patid="1", sex=sex, loaded_at=loaded_at
        ).write(tmp_path)
        current_df = refresh.demographic_upsert(spark, str(tmp_path), folder=folder)
        ((sex, first_loaded_at, last_loaded_at),) = sorted_rows(
            current_df, "sex", "first_loaded_at", "loaded_at"
        )
        return sex, first_loaded_at.year, last_loaded_at.year

    assert upsert_demographic(2021, 1, "F") == ("F", 2021, 2021)
    assert upsert_demographic(2019, 1, "M") == ("F", 2019, 2021)
    assert upsert_demographic(2021, 6, None) == (None, 2019, 2021)
    assert refresh.current_demographic_table(spark, folder).version() == 3


@pytest.mark.parametrize("broadcast_limit", [0, 500_000])
def test_refresh_updates_stored_conditions(
    spark, awkward_dir, folder, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_limit)
    changes_df = refresh.incidence_refresh_changes(spark, awkward_dir, folder=folder)
    assert_tables_equal(changes_df, expected(awkward_dir, "incidence_refresh_changes"))
    assert refresh.incidence_refresh_changes(
        spark, awkward_dir, folder=folder
    ).isEmpty()
    conditions_table = StoredTable(
        spark, f"{folder}/incident_conditions", FINDING_SCHEMA, FINDING_KEYS
    )
    assert conditions_table.version() == 2
    assert_tables_equal(
        conditions_table.read(), expected(awkward_dir, "stream_incident_conditions")
    )


def test_same_size_batch_with_different_rows_is_merged(spark, tmp_path, folder):
    for patid in ("1", "2", "2"):
        data_dir = (
            DatasetBuilder()
            .add("demographic", patid=patid)
            .write(tmp_path / uuid.uuid4().hex)
        )
        current_df = refresh.demographic_upsert(spark, data_dir, folder=folder)
    assert sorted_rows(current_df, "patid") == [("1",), ("2",)]
    assert refresh.current_demographic_table(spark, folder).version() == 2


@pytest.mark.parametrize("broadcast_limit", [0, 500_000])
def test_definition_change_recomputes_patients_without_new_rows(
    spark, tmp_path, folder, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_limit)
    early_load = {"loaded_at": datetime(2021, 9, 1, tzinfo=timezone.utc)}
    builder = (
        DatasetBuilder()
        .with_lookups()
        .test("1", **early_load)
        .diagnose("1", 50, "K30", **early_load)
    )

    def run_refresh():
        changes_df = refresh.incidence_refresh_changes(
            spark, builder.write(tmp_path), folder=folder
        )
        return sorted_rows(changes_df, "syn_pt_id", "ccsr_category", "change_type")

    builder.test("2").diagnose("2", 50)
    assert run_refresh() == [("s_2", "Fever", "insert")]
    builder.define("K30", "Dyspepsia")
    assert run_refresh() == [("s_1", "Dyspepsia", "insert")]


@pytest.mark.parametrize("has_own_rule", [False, True])
def test_small_batches_avoid_full_scan_and_shuffle_of_large_table(
    spark, rows, folder, has_own_rule
):
    combine = (
        partial(latest_version, keys=["id"], version="value") if has_own_rule else None
    )
    table = StoredTable(spark, folder, SCHEMA, ["id"], combine=combine)
    table.merge(
        "first", spark.range(600_000).selectExpr("'a' site", "int(id) id", "'1' value")
    )
    table.merge("second", rows(("a", 7, "2")))
    matched_df = table.lookup(rows(("a", 7, None), ("a", 599_000, None)))
    assert sorted(matched_df.collect()) == [("a", 7, "2"), ("a", 599_000, "1")]
    assert count_operator_output_rows(matched_df, "Scan parquet") < 60_000
    totals_df = table.read().agg(F.count("*"), F.count_if(F.col("value") == "2"))
    assert totals_df.collect() == [(600_000, 1)]
    assert count_operator_output_rows(totals_df, "Exchange") < 100


def test_compaction_keeps_snapshot_and_supersedes_older_commits(
    spark, table, rows, folder, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_OPEN_COMMITS", 3)
    large_df = spark.range(9_000).selectExpr(
        "'a' site", "int(id) id", "md5(string(id)) value"
    )
    table.merge("first", large_df)
    (snapshot_dir,) = Path(folder).glob("commit_id=*")
    for i in range(4):
        table.merge(str(i), rows(("b", i, "new")), rows(("a", i, None)))
    superseded_dirs = [Path(path).name for path in table.superseded()]
    assert len(superseded_dirs) >= 3 and snapshot_dir.name not in superseded_dirs
    vacuumed_dir = shutil.copytree(
        folder, f"{folder}_kept", ignore=shutil.ignore_patterns(*superseded_dirs)
    )
    vacuumed_df = StoredTable(
        spark, vacuumed_dir, SCHEMA, ["site", "id"], partition_by=["site"]
    ).read()
    assert sorted_rows(vacuumed_df.groupBy("site").agg(F.count("*"), F.min("id"))) == [
        ("a", 8_996, 4),
        ("b", 4, 0),
    ]
