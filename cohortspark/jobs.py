"""Job discovery and reference SQL for job results."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

JOB_PACKAGES = ("cohortspark.plans", "cohortspark.streaming")
USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all functions in the job packages that take ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for package in map(import_module, JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(import_module(module_info.name))
            jobs |= {
                name: member
                for name, member in members.items()
                if _is_job(member, module_info.name)
            }
    return jobs


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB query for a job's result under default settings, or None if there is none.

    The queries favour clarity over speed and share no code with the jobs, so the tests use them
    as an independent reference. A query lists any others it depends on after ``-- uses:``.
    """
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in JOB_PACKAGES
        for file in (files(package) / "sql").iterdir()
    }
    if name not in queries:
        return None
    ctes = ",\n".join(
        f"{cte} AS (\n{queries[cte]})" for cte in _resolve_dependencies(name, queries)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _is_job(member: object, module_name: str) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    return inspect.getfullargspec(member).args == ["spark", "data_dir"]


def _resolve_dependencies(name: str, queries: dict[str, str]) -> list[str]:
    deps = [
        dep.strip()
        for line in USES_DIRECTIVE_PATTERN.findall(queries[name])
        for dep in line.split(",")
    ]
    return list(
        dict.fromkeys(
            [
                *(cte for dep in deps for cte in _resolve_dependencies(dep, queries)),
                name,
            ]
        )
    )
