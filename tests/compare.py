"""Comparing results, whichever engine they come from."""

from __future__ import annotations

import datetime as dt
import importlib.util
import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from paxledger.plans import Query
from paxledger.sources.dataset import TABLE_SCHEMAS, table_path


def get_duckdb_sql(query: Query) -> str | None:
    """The statement beside the query's code that computes what it does, if there is one."""
    module = f"{query.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), query.__name__.upper(), None)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """The rows in the order of delivery, with instants in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(map(_in_utc, column.to_pylist()) for column in table.columns), strict=True
        )
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """The same rows, as often, in any order; floats may differ by rounding."""
    actual = sorted(
        to_tuples(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(statement).to_arrow_table()
    found = actual.toArrow()
    assert len(expected), "an empty result proves nothing"
    assert found.column_names == expected.column_names
    assert list(map(_kind, found.schema.types)) == list(
        map(_kind, expected.schema.types)
    )
    assert_same_rows(to_tuples(found), to_tuples(expected))


def _kind(data_type: pa.DataType) -> str:
    """A type as far as both engines agree on it: DuckDB widens integers and sums as it likes."""
    if pa.types.is_integer(data_type) or data_type == pa.decimal128(38, 0):
        return "integer"
    return "instant" if getattr(data_type, "tz", None) else str(data_type)


def _in_utc(value: object) -> object:
    return (
        value.astimezone(dt.UTC)
        if isinstance(value, dt.datetime) and value.tzinfo
        else value
    )


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    exact = [None if isinstance(value, float) else value for value in row]
    return tuple((value is None, value) for value in (*exact, *row))
