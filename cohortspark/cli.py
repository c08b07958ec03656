"""Command-line interface to list jobs, run a job, or extract a table from site data sources."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone
from pathlib import Path

from cohortspark.design import (
    ALL_CRITERIA,
    DEFAULT_DESIGN,
    DIAGNOSIS_CODE_SETS,
    DRUG_CODE_SETS,
    Period,
    StudyDesign,
)
from cohortspark.jobs import discover_jobs
from cohortspark.session import build_session
from cohortspark.sources.extract import extract_per_site, extract_pooled
from cohortspark.sources.files import save_table
from cohortspark.sources.formats import CSV, PARQUET
from cohortspark.sources.sites import CatalogSites, DatabaseSites, FileSites, SiteSource
from cohortspark.sources.tables import Tables

CRITERIA_BY_NAME = {criterion.name: criterion for criterion in ALL_CRITERIA}
BOOLEAN_VALUES = {"true": True, "false": False}


class UsageError(Exception):
    """Raised when command-line options conflict or are invalid for the selected job."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with ``argv``, defaulting to the process's command-line arguments."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    parser = argparse.ArgumentParser(prog="cohortspark", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="say what every job does").set_defaults(
        command=_list
    )
    _add_describe_arguments(
        subparsers.add_parser("describe", help="explain one job and its keywords")
    )
    _add_run_arguments(
        subparsers.add_parser("run", help="run one job on the pooled tables")
    )
    _add_extract_arguments(
        subparsers.add_parser("extract", help="run a SQL template at every site")
    )
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except UsageError as error:
        parser.error(str(error))


def _list(options: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _add_describe_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_describe)
    parser.add_argument("job", choices=list(discover_jobs()), metavar="job")


def _describe(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    print(f"{inspect.getdoc(job)}\n\nKeywords: {', '.join(job.__kwdefaults__)}")


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run)
    add = parser.add_argument
    add("job", choices=list(discover_jobs()), metavar="job")
    add("data_dir", help="folder with the pooled Parquet tables")
    add("--output", help="save the result as OUTPUT/<job>_result instead of showing it")
    add(
        "--format",
        choices=(PARQUET, CSV),
        default=PARQUET,
        help="format of the saved result",
    )
    add("--folder", help="where the job keeps what it stores")
    add("--sites", nargs="+", help="sites that take part (default: all)")
    add("--start", type=date.fromisoformat, default=DEFAULT_DESIGN.period.start)
    add("--end", type=date.fromisoformat, default=DEFAULT_DESIGN.period.end)
    add(
        "--today",
        type=date.fromisoformat,
        default=date.today(),
        help="the day for current ages",
    )
    add(
        "--codes",
        action="append",
        default=[],
        metavar="KIND=A,B",
        help="an indication's codes",
    )
    add(
        "--criteria",
        nargs="+",
        choices=list(CRITERIA_BY_NAME),
        help="the case definition",
    )
    add(
        "--input",
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="a saved table to use",
    )
    add(
        "--heavy-patients",
        nargs="*",
        help="all catch-all charts (default: sample for them)",
    )
    add(
        "--set",
        action="append",
        default=[],
        metavar="KEYWORD=VALUE",
        help="any other job keyword",
    )


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    try:
        job_kwargs = _build_job_kwargs(job, options)
    except ValueError as error:
        raise UsageError(error) from error
    spark = build_session(f"cohortspark {options.job}")
    if layout_errors := Tables(spark, options.data_dir).layout_problems():
        raise UsageError("; ".join(layout_errors))
    result_df = job(spark, options.data_dir, **job_kwargs)
    if options.output:
        save_table(result_df, options.output, f"{options.job}_result", options.format)
    else:
        result_df.show(truncate=False)


def _add_extract_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_extract)
    add = parser.add_argument
    add_source = parser.add_mutually_exclusive_group().add_argument
    add("template", type=Path, help="SQL file in which SiteSchema stands for the site")
    add("folder", help="where to save the extract")
    add("name", help="name of the extract")
    add("--sites", nargs="+", required=True)
    add_source(
        "--jdbc",
        metavar="URL",
        help="sites are schemas there (default: Spark's catalog)",
    )
    add_source(
        "--files", metavar="ROOT", help="sites deliver ROOT/<site>/<table>.parquet"
    )
    add(
        "--connection",
        type=Path,
        help="JSON file of JDBC settings, such as user and password",
    )
    add(
        "--split-column",
        help="date or number column by which to read a database in parallel",
    )
    add("--format", choices=(PARQUET, CSV), default=PARQUET)
    add(
        "--replace",
        choices=("all", "listed", "unfinished"),
        default="all",
        help="which sites",
    )


def _extract(options: argparse.Namespace) -> None:
    source = _build_source(options)
    template = options.template.read_text()
    extract_args = (
        source,
        template,
        options.sites,
        options.folder,
        options.name,
        options.format,
    )
    if options.replace == "all":
        extract = extract_pooled(*extract_args)
    else:
        extract = extract_per_site(
            *extract_args, resume=options.replace == "unfinished"
        )
    extract.report().show(len(options.sites), truncate=False)


def _build_source(options: argparse.Namespace) -> SiteSource:
    spark = build_session(f"cohortspark extract {options.name}")
    if options.jdbc:
        jdbc_options = (
            json.loads(options.connection.read_text()) if options.connection else {}
        )
        return DatabaseSites(
            spark, options.jdbc, jdbc_options, split_column=options.split_column
        )
    return (
        FileSites.under(spark, options.files) if options.files else CatalogSites(spark)
    )


def _build_design(options: argparse.Namespace) -> StudyDesign:
    criteria = tuple(CRITERIA_BY_NAME[name] for name in options.criteria or ())
    overrides = {
        kind: tuple(text.split(","))
        for kind, text in _parse_key_values(options.codes).items()
    }
    if unknown_kinds := overrides.keys() - {*DIAGNOSIS_CODE_SETS, *DRUG_CODE_SETS}:
        raise ValueError(f"No kind of indication is called {sorted(unknown_kinds)}")
    return StudyDesign(
        period=Period(options.start, options.end),
        sites=options.sites and tuple(options.sites),
        criteria=criteria or DEFAULT_DESIGN.criteria,
        diagnosis_code_sets={
            kind: overrides.get(kind, codes)
            for kind, codes in DIAGNOSIS_CODE_SETS.items()
        },
        drug_code_sets={
            kind: overrides.get(kind, codes) for kind, codes in DRUG_CODE_SETS.items()
        },
        today=options.today,
        inputs=_parse_key_values(options.input),
        heavy_patients=(
            None if options.heavy_patients is None else tuple(options.heavy_patients)
        ),
    )


def _build_job_kwargs(job: Callable, options: argparse.Namespace) -> dict[str, object]:
    """Build the job's keyword arguments from CLI options, rejecting any it does not accept."""
    defaults = job.__kwdefaults__
    design = _build_design(options)
    kwargs = {
        key: _parse_value(text, defaults.get(key))
        for key, text in _parse_key_values(options.set).items()
    }
    if options.folder:
        kwargs["folder"] = options.folder
    is_default_design = replace(design, sites=None) == replace(
        DEFAULT_DESIGN, today=design.today
    )
    if "design" in defaults or not is_default_design:
        kwargs["design"] = design
    elif design.sites:
        kwargs["sites"] = design.sites
    if unknown_keys := kwargs.keys() - defaults.keys():
        raise ValueError(
            f"{job.__name__} takes {list(defaults)}, but not {sorted(unknown_keys)}"
        )
    return kwargs


def _parse_key_values(pairs: Sequence[str]) -> dict[str, str]:
    if not all("=" in pair for pair in pairs):
        raise ValueError(f"Expected NAME=VALUE, not {pairs}")
    return dict(pair.split("=", 1) for pair in pairs)


def _parse_value(text: str, default: object) -> object:
    """Parse ``text`` into a value of the same type as ``default``."""
    match default:
        case bool() if text.lower() in BOOLEAN_VALUES:
            return BOOLEAN_VALUES[text.lower()]
        case bool():
            raise ValueError(f"Expected true or false, not {text!r}")
        case int() | float():
            return type(default)(text)
        case datetime():
            timestamp = datetime.fromisoformat(text)
            return (
                timestamp
                if timestamp.tzinfo
                else timestamp.replace(tzinfo=timezone.utc)
            )
        case date():
            return date.fromisoformat(text)
        case tuple():
            element_default = default[0] if default else ""
            return tuple(
                _parse_value(part, element_default) for part in text.split(",") if part
            )
    return text
