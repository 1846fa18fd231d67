"""Predefined queries over a directory of stored tables, each a function of ``(spark, data_dir)``.

The directory holds ``<table>.parquet`` for each table a query reads. Jobs write their files to
scratch directories in shared storage, and the query returns that output.

Each module has a companion ``_sql`` module with equivalent DuckDB SQL, which the tests use as a
reference for the query results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from routetally.plans import file_jobs, models, network, routes, streams, traffic


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by function name."""
    return {
        name: function
        for module in (file_jobs, streams, routes, traffic, network, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
