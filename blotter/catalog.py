"""Query discovery and lookup by name.

A query is any public function that requires only ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "dashboard",
    "quality",
    "reports",
    "network",
    "models",
    "streaming",
)


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name, ordered by package, module and name."""
    queries = {}
    for package in (import_module(f"blotter.{name}") for name in PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_query(function)
                ):
                    queries[name] = function
    return queries


def get_query_summary(query: Callable[..., DataFrame]) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"]
