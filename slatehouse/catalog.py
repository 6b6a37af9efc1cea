"""Discover the runnable queries and the reference SQL for their expected results."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_QUERY_PACKAGES = (
    "slatehouse.plans.landing",
    "slatehouse.plans.loading",
    "slatehouse.plans.users",
    "slatehouse.plans.quality",
    "slatehouse.plans.reports",
    "slatehouse.plans.models",
    "slatehouse.streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (import_module(f"{package}.queries") for package in _QUERY_PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_options(query: Query) -> list[inspect.Parameter]:
    """Return a query's keyword-only parameters, which exclude the session and data directory."""
    parameters = inspect.signature(query).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def get_expected_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query's default parameters, or None if it has none."""
    package = query.__module__.removesuffix(".queries")
    if package == query.__module__:
        return None
    path = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None
