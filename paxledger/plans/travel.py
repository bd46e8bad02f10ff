"""Passenger journey and booking lifecycle analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paxledger.analytics import journeys, lifecycle, records
from paxledger.sources.dataset import read_bookings_and_airports, read_table


def passenger_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each passenger's connecting legs into journeys from origin to final destination."""
    return journeys.journeys(read_table(spark, data_dir, "bookings"))


def new_route_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate direct routes for KL by current connecting passenger volume."""
    return journeys.missing_direct_routes(*read_bookings_and_airports(spark, data_dir))


def hub_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transfers and layover times per airport and airline pair."""
    return journeys.transfer_summary(read_table(spark, data_dir, "bookings"))


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize round-trip passengers' length of stay in nights, per country and season."""
    return journeys.stay_summary(*read_bookings_and_airports(spark, data_dir))


def overlapping_passenger_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find confirmed legs that depart during another flight booked for the same passenger."""
    return journeys.double_bookings(read_table(spark, data_dir, "bookings"))


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate of confirmed legs per airline, country and month."""
    return lifecycle.cancellation_summary(*read_bookings_and_airports(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and elapsed time of leg status transitions per airline."""
    return lifecycle.transition_summary(read_table(spark, data_dir, "bookings"))


def resolve_undated_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation without a departure date to the most likely confirmed leg."""
    return lifecycle.match_undated_cancellations(
        read_table(spark, data_dir, "bookings")
    )


def link_rescheduled_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records that represent the same leg with a rescheduled departure."""
    return lifecycle.rescheduled_legs(read_table(spark, data_dir, "bookings"))


def flatten_current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each booking record's latest version into passenger legs with flight numbers."""
    return records.current_passenger_legs(read_table(spark, data_dir, "booking_events"))


def record_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-leg change log across the versions of each booking record."""
    return records.segment_changes(read_table(spark, data_dir, "booking_events"))


def travel_party_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize solo travellers, adult parties, families and groups per destination country."""
    events_df = read_table(spark, data_dir, "booking_events")
    return records.party_mix(events_df, read_table(spark, data_dir, "airports"))


def flight_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count confirmed seats on each flight, by cabin and by seller."""
    return records.seats_per_flight(read_table(spark, data_dir, "booking_events"))


def travel_companion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of passengers linked by shared bookings."""
    return records.companion_groups(read_table(spark, data_dir, "booking_events"))
