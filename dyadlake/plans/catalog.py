"""Registry of jobs by name, with reference SQL that defines the expected output of most jobs."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from dyadlake.plans import (
    audits,
    behaviour,
    browsing,
    experiments,
    gold,
    learning,
    model_players,
    storage,
    streams,
)

_MODULES = (
    storage,
    gold,
    browsing,
    experiments,
    behaviour,
    audits,
    model_players,
    streams,
    learning,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_DEFINITIONS = {
    path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
    for path in (files("dyadlake.plans") / "sql").iterdir()
}

JOBS_WITH_SQL = [name for name in JOBS if name in _SQL_DEFINITIONS]


def get_job_sql(name: str) -> str:
    """Return a single DuckDB query that computes the named job's output from the input tables."""
    return with_definitions(f"SELECT * FROM {name}")


def with_definitions(query: str) -> str:
    """Prepend a CTE for each SQL definition that `query` depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _SQL_DEFINITIONS and name not in ctes:
                collect_dependencies(_SQL_DEFINITIONS[name])
                ctes[name] = f"{name} AS (\n{_SQL_DEFINITIONS[name]})"

    collect_dependencies(query)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM ({query})" if ctes else query
    )
