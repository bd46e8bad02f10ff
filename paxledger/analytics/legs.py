"""Passenger legs and their latest state.

Every booking update resends all of the booking's rows, and rows have no booking ID. A leg is
therefore keyed by passenger, airline, airports and departure, using null-safe equality. Its latest
row has the greatest event time, with ties broken by smallest status, then earliest arrival.

The latest row is always selected with an aggregation rather than a window function, so that partial
aggregation removes duplicates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxledger.functions.codes import CONFIRMED

ROUTE_KEYS = ["origin_airport", "destination_airport"]
AIRLINE_ROUTE_KEYS = ["operating_airline", *ROUTE_KEYS]
FLIGHT_KEYS = [*AIRLINE_ROUTE_KEYS, "departure_date"]
LEG_KEYS = ["uci", *FLIGHT_KEYS]
LEG_SCHEMA = """
    uci string, operating_airline string, origin_airport string, destination_airport string,
    departure_date timestamp
"""


def is_confirmed() -> Column:
    return F.col("booking_status") == CONFIRMED


def normalize_status_case(bookings: DataFrame) -> DataFrame:
    return bookings.withColumn("booking_status", F.upper("booking_status"))


def latest_row_sort_key(*tiebreakers: str) -> Column:
    """Build a struct sort key whose minimum identifies a leg's latest row.

    The struct contains ``event_time``, ``booking_status`` and the ``tiebreakers`` columns.
    Tiebreakers sort with nulls last.
    """
    fields = [
        (-F.unix_micros("event_time")).alias("_age"),
        "event_time",
        "booking_status",
    ]
    for name in tiebreakers:
        fields += [F.col(name).isNull().alias(f"_no_{name}"), name]
    return F.struct(*fields)


def has_latest_status(status: str) -> Column:
    """Return an aggregate expression that checks whether the group's latest row has ``status``.

    Unlike taking the minimum of a struct, this keeps a single integer per group, so Spark can use
    hash aggregation without sorting. The integer packs the event time into the high bits and the
    status rank into the lowest two.
    """
    row_status = F.col("booking_status")
    status_rank = (
        F.when(row_status < status, 2).when(row_status == status, 1).otherwise(0)
    )
    return F.pmod(F.max(F.unix_micros("event_time") * 4 + status_rank), F.lit(4)) == 1


def confirmed_legs(bookings: DataFrame) -> DataFrame:
    """Return the legs whose latest status is CONFIRMED (case-sensitive)."""
    return (
        bookings.groupBy(*LEG_KEYS)
        .agg(has_latest_status(CONFIRMED).alias("held"))
        .filter("held")
        .drop("held")
    )


def confirmed_legs_with_arrival(bookings: DataFrame) -> DataFrame:
    """Return the same legs as ``confirmed_legs``, with the latest row's ``arrival_date``."""
    return (
        bookings.groupBy(*LEG_KEYS)
        .agg(F.min(latest_row_sort_key("arrival_date")).alias("latest"))
        .filter(F.col("latest.booking_status") == CONFIRMED)
        .select(*LEG_KEYS, "latest.arrival_date")
    )
