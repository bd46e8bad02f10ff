"""General-purpose column expressions."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return functools.reduce(
        operator.and_, (F.col(column).isNotNull() for column in columns)
    )


def first_failure(checks: Iterable[tuple[Column, str]]) -> Column:
    """Return the first failed check's label, or null if all pass. A null check counts as failed."""
    return F.coalesce(
        *(F.when(~check.eqNullSafe(True), label) for check, label in checks)
    )


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is absent."""
    literal_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(literal_map, key)


def sum_if(condition: Column, column: Column | str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    column = F.col(column) if isinstance(column, str) else column
    return F.sum(F.when(condition, column).otherwise(0))


def share_of_group(column: str, *group_keys: str) -> Column:
    """Return each row's share of its group total. Meant for aggregates with few rows per group."""
    return F.col(column) / F.sum(column).over(Window.partitionBy(*group_keys))
