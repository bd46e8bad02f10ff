"""Helpers to create and configure a Spark session and ship code to its executors."""

from __future__ import annotations

import contextlib
import sys
import threading
from collections.abc import Iterator, Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Keep the last value of a duplicate JSON key. The parser reads this only from the session config.
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
# These settings do not affect results; the library also runs in a session without them.
STARTUP_SETTINGS = {
    # Iterative and streaming jobs generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # AQE regenerates the plan description after every stage, and the default mode is verbose.
    "spark.sql.ui.explainMode": "simple",
}

_conf_overrides: dict[tuple[SparkSession, str], tuple[str, int]] = {}
_conf_overrides_lock = threading.Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. ``settings`` and ``spark-submit`` options override ``DEFAULT_SETTINGS``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> None:
    """Apply the only session setting that results depend on. Called by every job and query."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")


@contextlib.contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Override a Spark setting for the duration of the ``with`` block.

    Blocks that set the same value may overlap, including across threads. The last one to exit
    restores the original value.
    """
    with _conf_overrides_lock:
        original_value, ref_count = _conf_overrides.get((spark, key)) or (
            spark.conf.get(key),
            0,
        )
        _conf_overrides[spark, key] = original_value, ref_count + 1
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            original_value, ref_count = _conf_overrides.pop((spark, key))
            if ref_count > 1:
                _conf_overrides[spark, key] = original_value, ref_count - 1
            else:
                spark.conf.set(key, original_value)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
