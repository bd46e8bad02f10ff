"""Route network analysis: airport centrality, communities and reachability from the Netherlands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paxledger.analytics import launches, network, planning
from paxledger.plans.dates import LAUNCH_REVIEW_DAY, TRIP_START
from paxledger.sources.dataset import read_bookings_and_airports, read_table


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the passenger flow graph."""
    return network.importance(read_table(spark, data_dir, "bookings"))


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of airports whose passenger traffic is mostly internal."""
    return network.communities(read_table(spark, data_dir, "bookings"))


def fewest_legs_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fewest legs from the Netherlands to each airport, on any airline and on KL only."""
    legs_df = network.fewest_legs(*read_bookings_and_airports(spark, data_dir))
    return legs_df.withColumnRenamed("fewest_own_legs", "fewest_kl_legs")


def shortest_distance_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance and detour ratio from the Netherlands to each airport."""
    return network.shortest_distances(*read_bookings_and_airports(spark, data_dir))


def earliest_arrival_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival at each airport from the Netherlands using feasible transfers."""
    return network.earliest_arrivals(
        *read_bookings_and_airports(spark, data_dir), TRIP_START
    )


def unserved_airport_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List airports not served by KL, with their traffic and the nearest served airport."""
    return network.catchment(*read_bookings_and_airports(spark, data_dir))


def offered_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List KL's scheduled one-stop connections through the Netherlands, with travel times."""
    return planning.timetable_connections(*read_bookings_and_airports(spark, data_dir))


def choose_new_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten new KL destinations that together lie closest to competitors' passenger demand."""
    return planning.best_new_destinations(*read_bookings_and_airports(spark, data_dir))


def route_launch_ramp_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly and cumulative passengers over each new route's first 26 weeks."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("route_launches", "launch_bookings")
    )
    return launches.ramp_up(*tables, LAUNCH_REVIEW_DAY)
