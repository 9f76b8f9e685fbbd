"""Discover and run built-in queries by name for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import flowfence.queries
from flowfence.sources.tables import Table

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(
        flowfence.queries.__path__, "flowfence.queries."
    ):
        members = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, func in members:
            has_query_signature = list(inspect.signature(func).parameters) == [
                "spark",
                "data_dir",
            ]
            if has_query_signature and not name.startswith("_"):
                queries[name] = func
    return queries


def run_query(spark: SparkSession, name: str, data_dir: str, target: str) -> DataFrame:
    """Run a built-in query on a data directory and overwrite the target table with the result."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"there is no analysis {name!r}; choose from {', '.join(sorted(queries))}"
        )
    return Table(spark, target).replace(queries[name](spark, data_dir))
