"""Built-in queries: functions of `(spark, data_dir)` that return one DataFrame.

`data_dir` contains the tables and logs as `<name>.parquet`, or is a database directory. It is never
modified: a query for a write job runs the full job against a sandbox in scratch space.

Where plain SQL can express a result, a `<QUERY>_SQL` constant in DuckDB's dialect is defined next to
the query. It is a simple, unoptimized reference implementation that the tests compare the query against.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = "lookups laps rulings catalog amendments quality races boards pace fleet live estimates".split()


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in _QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
