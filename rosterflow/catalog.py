"""Catalog of named queries, each taking a SparkSession and a folder of Parquet tables."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("jobs", "plans", "quality", "identity", "reports", "streaming", "learning")


def discover_queries(*packages: str) -> dict[str, Query]:
    """Return the public functions in each package's `queries` module (default: all packages)."""
    modules = (
        import_module(f"rosterflow.{package}.queries")
        for package in packages or PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
