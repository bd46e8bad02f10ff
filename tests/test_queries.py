"""Tests for every built-in query, compared with DuckDB where equivalent SQL exists."""

import pytest

from paxledger.operators.joins import BROADCAST_BYTES_SETTING
from paxledger.operators.timeline import HOT_KEY_ROWS_SETTING
from paxledger.plans import all_queries
from paxledger.sources.versioned import BUCKET_BYTES_SETTING
from tests.compare import assert_matches_sql, get_duckdb_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_duckdb_sql(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_duckdb_sql(QUERIES[name]), data_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_split_hot_keys_and_no_broadcasts(
    spark, set_conf, awkward_data, name
):
    set_conf(HOT_KEY_ROWS_SETTING, 6)
    set_conf(BUCKET_BYTES_SETTING, 8000)
    set_conf(BROADCAST_BYTES_SETTING, -1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    # AQE would coalesce this small dataset into one partition and mask cross-partition bugs.
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", 3)
    assert_matches_sql(
        QUERIES[name](spark, awkward_data), get_duckdb_sql(QUERIES[name]), awkward_data
    )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
