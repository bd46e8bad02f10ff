"""Data quality checks beyond per-line validation: feed-level audits and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxledger.analytics.airports import with_distance
from paxledger.analytics.legs import FLIGHT_KEYS
from paxledger.cleaning.bookings import check_booking_lines, rows_per_line
from paxledger.functions import codes
from paxledger.functions.columns import all_not_null, sum_if
from paxledger.functions.times import HOUR, MINUTE, micros_between, utc_date

LATE_EVENT_THRESHOLD = HOUR
MAX_FLIGHT_MINUTES = 24 * 60
MAX_SPEED_KMH = 1200


def delivery_audit(lines: DataFrame) -> DataFrame:
    """Reconcile input lines with the booking rows they produce, per ``received_at`` date.

    A line is a duplicate if the same text appears with a lower ``line_id`` on any day. Lines are
    compared by SHA-256 digest, so the raw text is read once and never shuffled.
    """
    hashed_lines = lines.withColumn("digest", F.unhex(F.sha2("raw_line", 256)))
    is_accepted = F.col("error").isNull()
    metrics = {
        "line_count": F.count("*"),
        "rejected_lines": F.count("error"),
        "booking_rows": F.sum(rows_per_line()),
        "dropped_passengers": sum_if(is_accepted, "dropped_passengers"),
        "dropped_products": sum_if(is_accepted, "dropped_products"),
        "late_lines": F.count_if(
            is_accepted
            & (micros_between("event_time", "received_at") > LATE_EVENT_THRESHOLD)
        ),
    }
    # Grouping sets compute the daily metrics and each digest's first-seen day in a single shuffle.
    aggregated = (
        check_booking_lines(hashed_lines)
        .withColumn("day", utc_date("received_at"))
        .groupingSets([["day"], ["digest"]], "day", "digest")
        .agg(
            F.min_by(utc_date("received_at"), "line_id").alias("received_day"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    daily_metrics = (
        sum_if(F.col("digest").isNull(), name).alias(name) for name in metrics
    )
    return (
        aggregated.groupBy("received_day")
        .agg(F.count("digest").alias("firsts"), *daily_metrics)
        .select(
            "received_day",
            "line_count",
            "rejected_lines",
            (F.col("rejected_lines") / F.col("line_count")).alias("reject_rate"),
            (F.col("line_count") - F.col("firsts")).alias("repeated_lines"),
            "booking_rows",
            "dropped_passengers",
            "dropped_products",
            "late_lines",
        )
    )


def find_invalid_flights(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Return booked flights with invalid times or airports, each with its first failed check."""
    keys = [*FLIGHT_KEYS, "arrival_date"]
    complete_bookings = bookings.filter(all_not_null(*keys))
    flights = complete_bookings.groupBy(*keys).agg(F.count("*").alias("booking_rows"))
    duration_minutes = micros_between("departure_date", "arrival_date") / MINUTE
    failure_reason = (
        F.when(F.col("origin_airport") == F.col("destination_airport"), "same_airport")
        .when(duration_minutes <= 0, "not_after_departure")
        .when(duration_minutes > MAX_FLIGHT_MINUTES, "too_long")
        .when(F.col("distance_km") > MAX_SPEED_KMH * duration_minutes / 60, "too_fast")
    )
    return (
        with_distance(flights, airports)
        .withColumns({"problem": failure_reason, "duration_minutes": duration_minutes})
        .filter(F.col("problem").isNotNull())
        .select(*keys, "problem", "distance_km", "duration_minutes", "booking_rows")
    )


def profile_conflicts(bookings: DataFrame) -> DataFrame:
    """Find passengers whose ages contradict their type or imply birth years over a year apart."""
    age = F.col("age")
    birth_year = (F.year(utc_date("event_time")) - age).cast("int")
    conflicting_type = F.when(age >= codes.ADULT_FROM_AGE, codes.CHILD).otherwise(
        codes.ADULT
    )
    return (
        bookings.filter(codes.is_possible_age(age))
        .groupBy("uci")
        .agg(
            F.count("*").alias("aged_rows"),
            F.min(birth_year).alias("first_birth_year"),
            F.max(birth_year).alias("last_birth_year"),
            F.count_if(F.upper("passenger_type") == conflicting_type).alias(
                "type_conflict_rows"
            ),
        )
        .filter("last_birth_year - first_birth_year > 1 OR type_conflict_rows > 0")
    )
