"""Registry of the built-in queries from all packages, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("streaming", "plans", "operators", "reports", "models")

Query = Callable[[SparkSession, str], DataFrame]


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions in a package's ``queries`` module whose signature is ``(spark, folder)``."""
    functions = inspect.getmembers(
        import_module(f"tillhouse.{package}.queries"), inspect.isfunction
    )
    return {
        name: function
        for name, function in functions
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
