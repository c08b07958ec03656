"""Tests for the command-line interface."""

from datetime import date

import pytest

from cohortspark import cli
from cohortspark.jobs import discover_jobs
from tests.support import DatasetBuilder, sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_describe_lists_job_keyword_arguments(capsys):
    cli.main(["describe", "chart_review_sample"])
    assert capsys.readouterr().out.endswith("Keywords: design, size, seed\n")


def test_options_configure_study_design(spark, tmp_path, folder):
    builder = DatasetBuilder().with_lookups()
    for site, patid, offset in (("a", "1", 0), ("a", "2", 40), ("b", "1", 0)):
        builder.diagnose(patid, offset, "U07.1", site=site)
    options = (
        f"--sites a --end 2021-03-31 --criteria any_dx --output {folder} --format csv"
    )
    options += " --heavy-patients a_1"
    cli.main(["run", "covid_index_event", builder.write(tmp_path), *options.split()])
    output_df = spark.read.csv(f"{folder}/covid_index_event_result", header=True)
    assert sorted_rows(output_df, "syn_pt_id", "index_date") == [("a_1", "2021-03-01")]


def test_accepts_custom_codes_and_computes_age_as_of_today(spark, tmp_path, folder):
    builder = (
        DatasetBuilder()
        .prescribe("1", 0, "local-7")
        .add("demographic", birth_date=date.today())
    )
    options = [
        builder.write(tmp_path),
        "--output",
        folder,
        "--codes",
        "remdesivir=local-7",
    ]
    for job in ("cohort_remdesivir", "age_groups"):
        cli.main(["run", job, *options])
    assert sorted_rows(spark.read.parquet(f"{folder}/cohort_remdesivir_result")) == [
        ("s_1",)
    ]
    assert (
        0
        <= spark.read.parquet(f"{folder}/age_groups_result").first().age_as_of_today
        < 0.01
    )


def test_set_option_casts_value_to_type_of_default(spark, small_dir, folder, capsys):
    cli.main(
        [
            "run",
            "site_preview",
            small_dir,
            "--sites",
            "site2",
            "--set",
            "rows=3",
            "--folder",
            folder,
        ]
    )
    assert spark.read.parquet(f"{folder}/demographic_test").count() == 3
    assert "site2_" in capsys.readouterr().out


@pytest.mark.parametrize(
    "options", ["--set colour=red", "--end 2021-01-01", "--start 2030-01-01"]
)
def test_rejects_unsupported_job_options(small_dir, options):
    with pytest.raises(SystemExit):
        cli.main(["run", "extract_profile", small_dir, *options.split()])


def test_extract_from_site_folders(spark, tmp_path, folder, capsys):
    DatasetBuilder().add("death", patid="1").write(tmp_path / "north")
    (tmp_path / "deaths.sql").write_text("SELECT patid FROM SiteSchema.death;")
    options = (
        f"{tmp_path}/deaths.sql {folder} death --files {tmp_path} --sites north south"
    )
    for scope in ("all", "listed", "unfinished"):
        cli.main(["extract", *options.split(), "--replace", scope])
        assert sorted_rows(spark.read.parquet(f"{folder}/death"), "syn_pt_id") == [
            ("north_1",)
        ]
        assert "south has no death table" in capsys.readouterr().out
