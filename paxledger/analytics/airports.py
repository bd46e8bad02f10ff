"""Airport lookups by IATA code, the join key used by bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxledger.functions.geo import great_circle_km, position
from paxledger.functions.zones import resolve_timezone
from paxledger.operators.joins import broadcast_if_small

_DERIVED_ATTRIBUTES = {
    "zone": lambda: resolve_timezone(F.col("timezone_string")),
    "position": lambda: position(F.col("latitude"), F.col("longitude")),
}


def with_primary_flag(airports: DataFrame) -> DataFrame:
    """Drop airports without an IATA code and flag the lowest id per code as ``is_primary``."""
    row_number = F.row_number().over(Window.partitionBy("iata").orderBy("airport_id"))
    return airports.filter(F.col("iata").isNotNull()).withColumn(
        "is_primary", row_number == 1
    )


def deduplicate_by_code(airports: DataFrame) -> DataFrame:
    """Keep one airport per IATA code. Codes are not unique, so use this to avoid join fan-out."""
    return with_primary_flag(airports).filter("is_primary").drop("is_primary")


def select_airport_attributes(airports: DataFrame, *attributes: str) -> DataFrame:
    """Select ``code`` and the given attributes: stored columns, ``zone`` or ``position``."""
    columns = (
        _DERIVED_ATTRIBUTES[name]().alias(name) if name in _DERIVED_ATTRIBUTES else name
        for name in attributes
    )
    return airports.select(F.col("iata").alias("code"), *columns)


def join_airport(
    df: DataFrame, airports: DataFrame, role: str, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Join airports on ``<role>_airport``, adding each attribute as ``<role>_<name>``.

    See ``select_airport_attributes`` for the supported attributes.
    """
    column_names = (f"{role}_{name}" for name in ("airport", *attributes))
    lookup = select_airport_attributes(airports, *attributes).toDF(*column_names)
    return df.join(broadcast_if_small(lookup), f"{role}_airport", how)


def filter_by_country(airports: DataFrame, country: str) -> DataFrame:
    return airports.filter(F.col("country") == country)


def with_distance(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``distance_km`` between origin and destination; null if either code is unknown."""
    primary_airports = deduplicate_by_code(airports)
    for role in ("origin", "destination"):
        routes = join_airport(routes, primary_airports, role, "position", how="left")
    position_columns = "origin_position", "destination_position"
    return routes.withColumn(
        "distance_km", great_circle_km(*map(F.col, position_columns))
    ).drop(*position_columns)
