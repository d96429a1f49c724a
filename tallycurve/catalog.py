"""Registry of query entry points and their reference SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

TOPICS = (
    "plans.published",
    "plans.dashboards",
    "plans.exploration",
    "plans.trends",
    "plans.quality",
    "plans.ingestion",
    "plans.revisions",
    "plans.forecasting",
    "streaming",
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each maps a session and a data directory to a DataFrame."""
    modules = [import_module(f"tallycurve.{topic}.queries") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(name: str) -> str | None:
    """Return the query as one DuckDB statement over the input tables, or None if it has no SQL.

    The statements favour clarity over scalability, and the tests validate the jobs against them.
    Each SQL file declares its dependencies in a ``-- uses:`` line.
    """
    if name not in _load_sql_statements():
        return None
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_statements()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- uses: (.+)$", _load_sql_statements()[name], re.MULTILINE)
    upstream = (
        [cte for dep in match[1].split(", ") for cte in _resolve_dependencies(dep)]
        if match
        else []
    )
    return list(dict.fromkeys([*upstream, name]))


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for topic in TOPICS
        for file in (resources.files(f"tallycurve.{topic}") / "sql").iterdir()
    }
