"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from logweir.queries import (
    files,
    fleet,
    inserts,
    keyed,
    lookups,
    query_log,
    rollups,
    storage,
    topics,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    topics,
    files,
    inserts,
    keyed,
    rollups,
    lookups,
    upkeep,
    query_log,
    storage,
    fleet,
)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `modules` by name, treating each as a query."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(*MODULES)


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run the named query against a data directory."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(QUERIES))}"
        )
    return QUERIES[name](spark, data_dir)
