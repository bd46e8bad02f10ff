"""Constants and validators for booking statuses, passenger types, ages and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid booking statuses for a leg. The feed may send them in any letter case.
CONFIRMED = "CONFIRMED"
CANCELLED = "CANCELLED"
STATUSES = (
    CONFIRMED,
    CANCELLED,
    "WAITING_LIST",
    "ON_REQUEST",
    "SEAT_AVAILABLE",
    "UNACCEPTED",
)

# Passenger types. Only the first two are documented for the feed.
ADULT = "ADT"
CHILD = "CHD"
INFANT = "INF"

ADULT_FROM_AGE = 12
MAX_AGE = 150

AIRLINE_CODE_LENGTH = 2
IATA_CODE_LENGTH = 3
ICAO_CODE_LENGTH = 4


def is_known_status(text: Column) -> Column:
    return F.lower(text).isin(*(status.lower() for status in STATUSES))


def is_known_passenger_type(text: Column) -> Column:
    return F.upper(text).isin(ADULT, CHILD)


def is_possible_age(age: Column) -> Column:
    return age.between(0, MAX_AGE)


def code_of_length(text: Column, length: int) -> Column:
    """Return ``text`` if it has exactly ``length`` code points, otherwise null."""
    return F.when(F.length(text) == length, text)
