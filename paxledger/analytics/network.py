"""Graph analytics on the route network derived from confirmed bookings.

Bookings are scanned once and aggregated to routes or flights before any iterative algorithm runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxledger.analytics.airports import (
    select_airport_attributes,
    filter_by_country,
    deduplicate_by_code,
    with_distance,
)
from paxledger.analytics.destinations import HOME_MARKET, Market
from paxledger.analytics.legs import ROUTE_KEYS, is_confirmed
from paxledger.functions.columns import sum_if
from paxledger.functions.times import MINUTE, micros_between, add_micros, utc_midnight
from paxledger.operators.communities import detect_communities
from paxledger.operators.nearest import find_nearest_targets
from paxledger.operators.pagerank import pagerank
from paxledger.operators.paths import propagate_min_labels
from paxledger.sources.scratch import MaterializedResult

MIN_CONNECTION_TIME = 45 * MINUTE

_EDGE_COLUMN_MAPPING = {"origin_airport": "source", "destination_airport": "target"}


def filter_confirmed_route_rows(bookings: DataFrame) -> DataFrame:
    """Keep CONFIRMED rows (case-sensitive) whose airport codes are non-null and different."""
    return bookings.filter(is_confirmed()).filter(
        "origin_airport <> destination_airport"
    )


def weighted_routes(bookings: DataFrame) -> DataFrame:
    """Return routes as ``source`` to ``target`` edges, with the row count as ``weight``."""
    routes = (
        filter_confirmed_route_rows(bookings)
        .groupBy(*ROUTE_KEYS)
        .agg(F.count("*").alias("weight"))
    )
    return routes.withColumnsRenamed(_EDGE_COLUMN_MAPPING)


def importance(bookings: DataFrame) -> DataFrame:
    """Compute each airport's passenger-weighted PageRank and its inbound and outbound traffic."""
    routes = MaterializedResult(weighted_routes(bookings)).rows
    is_inbound = F.col("node") == F.col("target")
    return (
        routes.withColumn("node", F.explode(F.array("source", "target")))
        .groupBy("node")
        .agg(
            sum_if(is_inbound, "weight").alias("in"),
            sum_if(~is_inbound, "weight").alias("out"),
        )
        .join(pagerank(routes), "node")
        .select("node", "rank", "in", "out")
        .toDF("airport_code", "importance", "inbound_passengers", "outbound_passengers")
    )


def communities(bookings: DataFrame) -> DataFrame:
    """Detect communities of airports whose passenger traffic is mostly internal."""
    assignments = detect_communities(weighted_routes(bookings))
    return assignments.toDF("airport_code", "traffic", "community")


def fewest_legs(
    bookings: DataFrame, airports: DataFrame, market: Market = HOME_MARKET
) -> DataFrame:
    """Return the minimum leg count from the origin country to each airport, or null if unreachable.

    ``fewest_legs`` allows any airline, and ``fewest_own_legs`` only the market's airline. Both are
    computed in a single traversal of a graph with one layer per search.
    """
    is_own_route = F.bool_or(F.col("operating_airline") == market.airline)
    routes = MaterializedResult(
        filter_confirmed_route_rows(bookings)
        .groupBy(*ROUTE_KEYS)
        .agg(is_own_route.alias("is_own"))
    ).rows

    def explode_layers(df: DataFrame) -> DataFrame:
        return df.withColumn("own_only", F.explode(F.lit([False, True])))

    def build_node_key(code_column: str) -> Column:
        return F.struct(F.col(code_column).alias("code"), "own_only")

    edges = (
        explode_layers(routes)
        .filter(F.col("is_own") | ~F.col("own_only"))
        .select(
            *(
                build_node_key(code_column).alias(endpoint)
                for code_column, endpoint in _EDGE_COLUMN_MAPPING.items()
            )
        )
    )
    source_nodes = explode_layers(_home_airports(airports, market)).select(
        build_node_key("code").alias("node"), F.lit(0).alias("label")
    )
    leg_counts = (
        propagate_min_labels(
            source_nodes, edges, extend=lambda leg_count: leg_count + 1
        )
        .groupBy(F.col("node.code").alias("airport_code"))
        .agg(
            F.min("label").alias("fewest_legs"),
            F.min(F.when(F.col("node.own_only"), F.col("label"))).alias(
                "fewest_own_legs"
            ),
        )
    )
    return (
        _distinct_airport_codes(routes)
        .toDF("airport_code")
        .join(leg_counts, "airport_code", "left")
    )


def shortest_distances(
    bookings: DataFrame, airports: DataFrame, market: Market = HOME_MARKET
) -> DataFrame:
    """Compute the shortest-path distance from the origin country to each reachable foreign airport.

    ``detour`` is the ratio of that distance to the direct distance from the nearest home airport.
    """
    route_distances = with_distance(
        filter_confirmed_route_rows(bookings).select(*ROUTE_KEYS).distinct(), airports
    )
    routes = MaterializedResult(
        route_distances.filter(F.col("distance_km").isNotNull())
    ).rows
    airport_attributes = select_airport_attributes(
        deduplicate_by_code(airports), "country", "position"
    )
    network_airports = MaterializedResult(
        airport_attributes.join(_distinct_airport_codes(routes), "code", "left_semi")
    ).rows
    is_home = F.col("country") == market.origin_country
    home_airports = network_airports.filter(is_home)
    foreign_airports = network_airports.filter(~is_home)

    network_distances = propagate_min_labels(
        home_airports.select(F.col("code").alias("node"), F.lit(0.0).alias("label")),
        routes.withColumnsRenamed(_EDGE_COLUMN_MAPPING),
        extend=lambda km: km + F.col("distance_km"),
    )
    return (
        foreign_airports.join(network_distances.toDF("code", "network_km"), "code")
        .join(find_nearest_targets(foreign_airports, home_airports), "code")
        .select(
            F.col("code").alias("airport_code"),
            "country",
            "network_km",
            F.col("distance_km").alias("direct_km"),
            F.try_divide("network_km", "distance_km").alias("detour"),
        )
    )


def earliest_arrivals(
    bookings: DataFrame,
    airports: DataFrame,
    start_date: dt.date,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Find the earliest arrival at each foreign airport, starting at 00:00 UTC on ``start_date``."""
    flights = (
        filter_confirmed_route_rows(bookings)
        .filter(F.col("departure_date") >= utc_midnight(start_date))
        .filter(F.col("arrival_date") > F.col("departure_date"))
        .groupBy(*ROUTE_KEYS, "departure_date")
        .agg(F.min("arrival_date").alias("arrival_date"))
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    )
    # Seed home airports MIN_CONNECTION_TIME before midnight so the day's first flight is eligible.
    initial_arrival = add_micros(utc_midnight(start_date), -MIN_CONNECTION_TIME)
    source_nodes = _home_airports(airports, market).select(
        F.col("code").alias("node"), initial_arrival.alias("label")
    )

    def get_next_arrival(previous_arrival: Column) -> Column:
        can_connect = (
            micros_between(previous_arrival, "departure_date") >= MIN_CONNECTION_TIME
        )
        return F.when(can_connect, F.col("arrival_date"))

    arrivals = propagate_min_labels(source_nodes, flights, extend=get_next_arrival)
    return arrivals.filter(F.col("label") > initial_arrival).toDF(
        "airport_code", "earliest_arrival"
    )


def catchment(
    bookings: DataFrame, airports: DataFrame, market: Market = HOME_MARKET
) -> DataFrame:
    """Return the airline's unserved airports, each with its traffic and nearest served airport."""
    arrivals = (
        bookings.filter(is_confirmed())
        .groupBy(F.col("destination_airport").alias("code"))
        .agg(
            F.count("*").alias("rival_passengers"),
            F.bool_or(F.col("operating_airline") == market.airline).alias("is_served"),
        )
    )
    airport_attributes = select_airport_attributes(
        deduplicate_by_code(airports), "country", "airport_type", "position"
    )
    traffic_defaults = {"rival_passengers": 0, "is_served": False}
    airport_traffic = MaterializedResult(
        airport_attributes.join(arrivals, "code", "left").fillna(traffic_defaults)
    ).rows
    unserved = airport_traffic.filter(
        ~F.col("is_served") & (F.col("airport_type") == "airport")
    )
    nearest_served = find_nearest_targets(unserved, airport_traffic.filter("is_served"))
    return unserved.join(nearest_served, "code", "left").select(
        F.col("code").alias("iata"),
        "country",
        "rival_passengers",
        F.col("nearest").alias("nearest_served"),
        "distance_km",
    )


def _home_airports(airports: DataFrame, market: Market) -> DataFrame:
    return select_airport_attributes(
        filter_by_country(deduplicate_by_code(airports), market.origin_country)
    )


def _distinct_airport_codes(routes: DataFrame) -> DataFrame:
    return routes.select(F.explode(F.array(*ROUTE_KEYS)).alias("code")).distinct()
