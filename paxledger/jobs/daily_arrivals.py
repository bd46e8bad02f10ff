"""Materialized daily passenger counts based on each leg's latest status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxledger.analytics.airports import join_airport, deduplicate_by_code
from paxledger.analytics.destinations import (
    COUNTRY_DAY_KEYS,
    HOME_MARKET,
    Market,
    get_market_bookings,
)
from paxledger.analytics.legs import LEG_SCHEMA, is_confirmed
from paxledger.functions.columns import all_not_null
from paxledger.functions.zones import local_date
from paxledger.jobs.merges import LatestLegs
from paxledger.sources.scratch import MaterializedResult, cached
from paxledger.sources.versioned import SnapshotTable

_COUNTRY_DAY_SCHEMA = "local_arrival_date date, destination_country string"
_COUNTS_SCHEMA = f"{_COUNTRY_DAY_SCHEMA}, passengers bigint"
_LEGS_SCHEMA = f"""
    {LEG_SCHEMA}, event_time timestamp, booking_status string, arrival_date timestamp,
    {_COUNTRY_DAY_SCHEMA}
"""


class DailyArrivals:
    """Incrementally maintained counts of the market's confirmed legs by local arrival date and country.

    A leg's new latest row increments its group's count, and the row it replaced decrements its own
    group's count. Stale and duplicate rows replace nothing, so applying a batch is idempotent. If a
    run is interrupted between the two writes, the next call brings the counts up to date.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        airports: DataFrame,
        market: Market = HOME_MARKET,
        grain: str = "year",
    ) -> None:
        self._airports = MaterializedResult(deduplicate_by_code(airports)).rows
        self._market = market
        tiebreakers = ["arrival_date", *COUNTRY_DAY_KEYS]
        self._legs = LatestLegs(
            spark, f"{folder}/legs", _LEGS_SCHEMA, tiebreakers, grain
        )
        self._counts = SnapshotTable(spark, f"{folder}/counts", _COUNTS_SCHEMA)

    def read(self) -> DataFrame:
        return self._counts.read()

    def apply(self, bookings: DataFrame) -> None:
        # Airline and airports are part of the leg key, so it is safe to filter by market first.
        legs = get_market_bookings(
            bookings.drop("age", "passenger_type"), self._airports, self._market
        )
        legs = join_airport(legs, self._airports, "destination", "country", "zone")
        legs = legs.withColumn(
            "local_arrival_date", local_date("arrival_date", "destination_zone")
        )
        self._catch_up()
        with cached(legs):
            self._legs.merge_with_changes(legs)
        self._catch_up()

    def _catch_up(self) -> None:
        version = self._counts.next_version()
        if version < self._legs.changes.next_version():
            changes = self._legs.changes.read_since(version)
            self._counts.publish(
                version, _apply_count_deltas(self._counts.read(), changes)
            )


def _apply_count_deltas(counts: DataFrame, changes: DataFrame) -> DataFrame:
    columns = ["booking_status", *COUNTRY_DAY_KEYS]
    increment = F.struct(*columns, F.lit(1).alias("passengers"))
    decrement = F.struct(
        *(f"replaced.{name}" for name in columns), F.lit(-1).alias("passengers")
    )
    return (
        changes.select(F.inline(F.array(increment, decrement)))
        .filter(is_confirmed() & all_not_null("local_arrival_date"))
        .drop("booking_status")
        .unionByName(counts)
        .groupBy(*COUNTRY_DAY_KEYS)
        .agg(F.sum("passengers").alias("passengers"))
        .filter(F.col("passengers") != 0)
    )
