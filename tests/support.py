"""Helpers for building small test datasets and comparing results."""

import json
import math
import uuid
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortspark.jobs import get_reference_sql
from cohortspark.sources.tables import PATIENT_TABLE_SCHEMAS, SCHEMAS

INDEX_DATE = date(2021, 3, 1)
LOADED_AT = datetime(2023, 1, 1, tzinfo=timezone.utc)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(offset):
    """Return the date `offset` days after INDEX_DATE, or None if `offset` is None."""
    return None if offset is None else INDEX_DATE + timedelta(days=offset)


class DatasetBuilder:
    """Build synthetic rows for every table. Unspecified columns are null or take a default."""

    def __init__(self):
        self.rows = {name: [] for name in SCHEMAS}
        self.ids = count(1)

    def add(self, table, **values):
        if table in PATIENT_TABLE_SCHEMAS:
            record_id = next(self.ids)
            id_column = "lab_result_cm_id" if table == "lab_result_cm" else f"{table}id"
            loaded_at = LOADED_AT + timedelta(seconds=record_id)
            values = {
                "site": "s",
                id_column: record_id,
                "loaded_at": loaded_at,
                **values,
            }
        self.rows[table].append(values)
        return self

    def with_lookups(self):
        self.add("covid_tests", concept_code="antigen", test_type="Ag")
        for code, category in (("R50.9", "Fever"), ("D64.9", "Anemia")):
            self.define(code, category)
        return self

    def define(self, code, category, stringent=1):
        return self.add(
            "pasc_definition",
            icd_10_cm_code_clean=code,
            pasc=category,
            pasc_name_simple=category and category[:3].lower(),
            selected_stringent=stringent,
        )

    def test(self, patid, offset=0, result="POSITIVE", **values):
        values = {"lab_loinc": "antigen", "result_date": day(offset), **values}
        return self.add("lab_result_cm", patid=patid, result_qual=result, **values)

    def diagnose(self, patid, offset, dx="R50.9", **values):
        return self.add(
            "diagnosis", patid=patid, dx=dx, **{"admit_date": day(offset), **values}
        )

    def prescribe(self, patid, offset, code="2587899", **values):
        values = {"rx_start_date": str(day(offset)), **values}
        return self.add("prescribing", patid=patid, rxnorm_cui=code, **values)

    def write(self, data_dir):
        """Append the buffered rows to the tables in `data_dir` as new files, then clear them."""
        for name, rows in self.rows.items():
            table_dir = Path(data_dir, f"{name}.parquet")
            if rows or not table_dir.exists():
                table_dir.mkdir(parents=True, exist_ok=True)
                fields = (column.split() for column in SCHEMAS[name].split(","))
                schema = pa.schema(
                    (column, ARROW_TYPES[dtype]) for column, dtype in fields
                )
                pq.write_table(
                    pa.Table.from_pylist(rows, schema),
                    table_dir / f"{uuid.uuid4()}.parquet",
                )
            rows.clear()
        return str(data_dir)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(statement).arrow())


def expected(data_dir, job_name):
    """Return a job's expected output by running its reference SQL."""
    return run_sql(data_dir, get_reference_sql(job_name))


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_operator_output_rows(df, operator):
    """Count the rows output by operators with this name prefix when `df` was last collected."""

    def count_rows(node):
        class_name = node.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec":
            return count_rows(node.executedPlan())
        if class_name.endswith("QueryStageExec"):
            return count_rows(node.plan())
        metric = "shuffleRecordsWritten" if operator == "Exchange" else "numOutputRows"
        node_rows = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(operator)
            else 0
        )
        return node_rows + sum(
            count_rows(node.children().apply(i)) for i in range(node.children().size())
        )

    return count_rows(df._jdf.queryExecution().executedPlan())


@contextmanager
def task_metrics(spark, tmp_path):
    """Yield a list that is filled on exit with the metrics of every task run in the block."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_dir = tmp_path / uuid.uuid4().hex
    log_dir.mkdir()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    metrics = []
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    metrics += [event["Task Metrics"] for event in events if "Task Metrics" in event]


def sorted_rows(result, *columns):
    """Return the rows of a DataFrame or Arrow table as a sorted list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [
        _cast_to_utc(table[name]).to_pylist() for name in columns or table.column_names
    ]
    return sorted(
        zip(*values, strict=True), key=lambda row: [_order(value) for value in row]
    )


def assert_tables_equal(actual, reference):
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual, reference = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, reference)
    )
    assert _get_column_types(actual) == _get_column_types(reference)
    assert actual.num_rows == reference.num_rows
    for actual_row, reference_row in zip(
        sorted_rows(actual), sorted_rows(reference), strict=True
    ):
        if actual_row != reference_row:
            assert actual_row == tuple(map(_approx_if_float, reference_row))


def _cast_to_utc(column):
    return (
        column.cast(ARROW_TYPES["timestamp"])
        if pa.types.is_timestamp(column.type)
        else column
    )


def _get_column_types(table):
    return [(name, _cast_to_utc(table[name]).type) for name in table.column_names]


def _order(value):
    if value is None:
        return (2, 0)
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (0, float(f"{value:.8g}"))
    return (0, value)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )
