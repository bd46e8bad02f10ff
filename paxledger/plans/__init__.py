"""Predefined queries: each takes a SparkSession and a dataset directory and returns a DataFrame.

They bind the library's jobs and analyses to the tables in ``sources.dataset`` and the dates in
``plans.dates``. Queries that write output use a new directory under ``spark.checkpoint.dir`` and
return the data read back from it. The ``*_sql`` modules hold equivalent DuckDB queries, which the
tests use as an independent reference.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "loading",
    "upkeep",
    "audits",
    "reports",
    "travel",
    "streams",
    "network",
    "estimates",
    "learning",
)


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{submodule}")
        for submodule in _QUERY_MODULES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
