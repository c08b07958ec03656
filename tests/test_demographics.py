"""Demographics with custom inputs and reference dates, and the analytic flat file."""

from datetime import date

from cohortspark import StudyDesign
from cohortspark.plans.analysis import analytic_flat_file, outcome_crosstab
from cohortspark.plans.cohorts import covid_index_event
from cohortspark.plans.demographics import demographic_cleanup
from cohortspark.sources.files import save_table
from tests.support import DatasetBuilder, assert_tables_equal, expected, sorted_rows


def test_csv_codes_stay_strings_and_today_is_configurable(spark, tmp_path):
    csv_path = tmp_path / "people.csv"
    csv_path.write_text(
        "site,patid,birth_date,sex,race,hispanic\n01,007,2000-01-01,F,09,Y\n"
    )
    design = StudyDesign(today=date(2004, 1, 1))
    cleaned_df = demographic_cleanup(
        spark, "no raw tables", design=design, demographic=str(csv_path)
    )
    assert sorted_rows(cleaned_df, "syn_pt_id", "race", "age_as_of_today_group") == [
        ("01_007", "09", "1-4")
    ]


def test_totals_count_distinct_patients_despite_conflicting_records(spark, tmp_path):
    builder = (
        DatasetBuilder()
        .with_lookups()
        .test("1")
        .diagnose("1", 40)
        .test("2")
        .test("undescribed")
    )
    for patid, sex in (("1", "F"), ("1", "F"), ("1", "M"), ("2", "M"), ("2", None)):
        builder.add("demographic", patid=patid, sex=sex)
    assert sorted_rows(outcome_crosstab(spark, builder.write(tmp_path))) == [
        ("All", True, 1, 1, 2),
        ("Female", False, None, 1, 1),
        ("Male", False, 1, 1, 2),
    ]


def test_rerun_overwrites_flat_file(spark, small_dir, folder):
    analytic_flat_file(spark, small_dir, folder=folder)
    analytic_flat_file(
        spark, small_dir, folder=folder, design=StudyDesign(sites=("site2",))
    )
    assert set(sorted_rows(spark.read.parquet(f"{folder}/flat_file"), "site")) == {
        ("site2",)
    }


def test_saved_index_is_reusable_as_job_input(spark, small_dir, folder):
    save_table(covid_index_event(spark, small_dir), folder, "index")
    names = ("diagnosis", "demographic", "pasc_definition")
    inputs = {
        "index": f"{folder}/index",
        **{name: f"{small_dir}/{name}.parquet" for name in names},
    }
    flat_file_df = analytic_flat_file(
        spark, "no raw tables", design=StudyDesign(inputs=inputs)
    )
    assert_tables_equal(flat_file_df, expected(small_dir, "analytic_flat_file"))
