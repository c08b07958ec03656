"""Check that every job with a reference SQL query returns exactly the same result."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortspark.jobs import discover_jobs, get_reference_sql
from cohortspark.sources import formats
from tests.support import assert_tables_equal, expected, get_physical_plan

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]

pytestmark = pytest.mark.filterwarnings("ignore:.*no birth date")


def assert_efficient_plan(df):
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(df)
    )


@pytest.fixture(scope="module")
def checked_saves(spark):
    """Check the physical plan of every DataFrame that a job writes or checkpoints."""

    def with_plan_check(save):
        def check_and_save(df, *args):
            assert_efficient_plan(df)
            return save(df, *args)

        return check_and_save

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "checkpoint", with_plan_check(dataframe_cls.checkpoint)
        )
        patch.setattr(formats, "writer", with_plan_check(formats.writer))
        yield


@pytest.fixture(scope="module")
def runs(request, spark, checked_saves):
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle."""

    def run_job(name, data_dir):
        result_df = JOBS[name](spark, data_dir)
        assert_efficient_plan(result_df)
        return result_df.toArrow()

    selected = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    cases = [(case["name"], case["tables"]) for case in selected]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(run_job, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_without_cross_joins_or_python_udfs(
    request, runs, name, tables
):
    result = runs[name, tables].result()
    assert result.num_rows > 0
    assert_tables_equal(result, expected(request.getfixturevalue(tables), name))
