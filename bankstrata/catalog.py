"""Query discovery and lookup by name for the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "dimension", "monitoring", "gold", "fraud", "streaming")


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's `queries` module, keyed by name."""
    module = import_module(f"bankstrata.{package}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }


def format_catalog() -> str:
    """Format a listing of each package's queries with the first line of their docstrings."""
    lines = []
    for package in PACKAGES:
        lines.append(f"\n{package}:")
        for name, query in get_package_queries(package).items():
            lines += [f"  {name}", f"      {inspect.getdoc(query).splitlines()[0]}"]
    return "\n".join(lines)
