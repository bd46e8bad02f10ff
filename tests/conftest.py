from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from paxledger.plans import Query
from paxledger.session import build_session
from paxledger.sources.warehouse import create_scratch_database
from tests.awkward import write_edge_case_dataset
from tests.builders import EQUATOR_AIRPORTS, write_dataset
from tests.compare import assert_same_rows

# Tune the JVM for thousands of tiny jobs, where every local file write forks a chmod process.
LINUX_JVM_OPTIONS = (
    "-Xms3g -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    " -Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "paxledger-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                LINUX_JVM_OPTIONS if sys.platform == "linux" else ""
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.maxPlanStringLength": "1000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset with daylight saving to expose timezone-dependent behavior.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def expect(spark: SparkSession, tmp_path: Path) -> Callable[..., Callable[..., None]]:
    """``expect(query, **tables)(schema, *rows)`` checks a query's columns, types and rows."""

    def run_query(query: Query, **tables: list[dict]) -> Callable[..., None]:
        result = query(
            spark, write_dataset(tmp_path, **{"airports": EQUATOR_AIRPORTS} | tables)
        )

        def assert_result(schema: str, *rows: tuple) -> None:
            assert (
                result.schema.simpleString()
                == StructType.fromDDL(schema).simpleString()
            )
            assert_same_rows(result, rows)

        return assert_result

    return run_query


@pytest.fixture
def database(spark: SparkSession) -> str:
    return create_scratch_database(spark)


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
