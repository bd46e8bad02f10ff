"""Demand trends over time and market shares by airline and route."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxledger.analytics.airports import (
    join_airport,
    deduplicate_by_code,
    with_distance,
)
from paxledger.analytics.destinations import HOME_MARKET, Market, get_market_bookings
from paxledger.analytics.legs import (
    AIRLINE_ROUTE_KEYS,
    LEG_KEYS,
    ROUTE_KEYS,
    confirmed_legs,
    has_latest_status,
    is_confirmed,
)
from paxledger.functions.codes import CONFIRMED
from paxledger.functions.columns import all_not_null, share_of_group, sum_if
from paxledger.functions.times import (
    DAY,
    DateRange,
    calendar_labels,
    micros_between,
    utc_date,
)
from paxledger.functions.zones import local_date

# Exactly 52 weeks, so that year-over-year comparisons use the same weekday.
YEAR_IN_DAYS = 364
CURVE_DAYS = (0, 1, 3, 7, 14, 30, 60, 90, 180)


def fill_missing_dates(daily: DataFrame, dates: DateRange) -> DataFrame:
    """Zero-fill the ``dates`` missing for each country in the output of ``daily_counts``."""
    # Attach the date spine to each country's first row, so that ``daily`` is computed only once.
    row_number = F.row_number().over(
        Window.partitionBy("destination_country").orderBy("passengers")
    )
    date_spine = F.when(F.col("place") == 1, dates.days()).otherwise(F.array())
    exploded_dates = F.posexplode(F.concat(F.array("local_arrival_date"), date_spine))
    return (
        daily.withColumn("place", row_number)
        .select(
            "destination_country",
            "passengers",
            exploded_dates.alias("index", "local_arrival_date"),
        )
        .groupBy("destination_country", "local_arrival_date")
        .agg(sum_if(F.col("index") == 0, "passengers").alias("passengers"))
    )


def demand_trend(daily: DataFrame, dates: DateRange) -> DataFrame:
    """Fill date gaps in ``daily_counts`` output and add rolling totals and year-over-year growth.

    Rolling totals include days before ``dates``. Each country's window partition has one row per
    calendar day.
    """
    country_window = Window.partitionBy("destination_country").orderBy(
        F.unix_date("local_arrival_date")
    )

    def rolling_sum(days: int, days_ago: int = 0) -> Column:
        frame = country_window.rangeBetween(1 - days - days_ago, -days_ago)
        return F.coalesce(F.sum("passengers").over(frame), F.lit(0))

    rolling_totals = {
        "last_7_days": rolling_sum(7),
        "last_28_days": rolling_sum(28),
        "year_before_28_days": rolling_sum(28, YEAR_IN_DAYS),
    }
    return (
        fill_missing_dates(daily, dates)
        .withColumns(rolling_totals)
        .filter(F.col("local_arrival_date").between(dates.start, dates.end))
        .withColumn("growth", F.try_divide("last_28_days", "year_before_28_days") - 1)
    )


def monthly_booking_snapshots(
    bookings: DataFrame,
    airports: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Count confirmed future passengers per country as of the start of each month.

    Snapshots cover the months from ``start_date`` to ``end_date`` and use only earlier events.
    To avoid replaying the bookings per snapshot, each leg is reduced to its latest status in each
    month with events. That status is valid until the next such month or the leg's departure.
    """

    def month_index(timestamp_column: str) -> Column:
        day = utc_date(timestamp_column)
        return (F.year(day) - start_date.year) * 12 + F.month(day) - start_date.month

    last_month_index = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month
    )
    primary_airports = deduplicate_by_code(airports)
    # Each leg's window partition has at most one row per snapshot.
    next_change = F.lead("since").over(Window.partitionBy(*LEG_KEYS).orderBy("since"))
    confirmed_intervals = (
        get_market_bookings(
            bookings.filter(all_not_null("departure_date")), primary_airports, market
        )
        .withColumn("since", F.greatest(month_index("event_time") + 1, F.lit(0)))
        .withColumn(
            "horizon", F.least(month_index("departure_date"), F.lit(last_month_index))
        )
        .filter(F.col("since") <= F.col("horizon"))
        .groupBy(*LEG_KEYS, "since", "horizon")
        .agg(has_latest_status(CONFIRMED).alias("held"))
        .withColumn("until", F.least(next_change - 1, "horizon"))
        .filter("held")
    )
    snapshot_date = F.add_months(F.lit(start_date.replace(day=1)), "snapshot_no")
    return (
        join_airport(confirmed_intervals, primary_airports, "destination", "country")
        .withColumn("snapshot_no", F.explode(F.sequence("since", "until")))
        .groupBy(snapshot_date.alias("snapshot_date"), "destination_country")
        .agg(F.count("*").alias("passengers"))
    )


def lead_time_curve(
    bookings: DataFrame, airports: DataFrame, days_before: Sequence[int] = CURVE_DAYS
) -> DataFrame:
    """Compute each country's share of final passengers confirmed by each lead time in days."""
    first_confirmed_at = F.min(F.when(is_confirmed(), F.col("event_time")))
    legs = (
        bookings.filter(all_not_null("destination_airport", "departure_date"))
        .groupBy(*LEG_KEYS)
        .agg(
            has_latest_status(CONFIRMED).alias("held"),
            first_confirmed_at.alias("confirmed_at"),
        )
        .filter("held")
    )
    lead_time = micros_between("confirmed_at", "departure_date")
    curve_points = (
        F.struct(
            F.lit(days).alias("days_before"),
            F.count_if(lead_time >= days * DAY).alias("booked"),
        )
        for days in days_before
    )
    return (
        join_airport(legs, deduplicate_by_code(airports), "destination", "country")
        .groupBy("destination_country")
        .agg(
            F.array(*curve_points).alias("points"),
            F.count("*").alias("final_passengers"),
        )
        .select("destination_country", F.inline("points"), "final_passengers")
        .withColumn("share", F.col("booked") / F.col("final_passengers"))
    )


def market_shares(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute airline passenger shares by country pair and local departure season and weekday."""
    primary_airports = deduplicate_by_code(airports)
    legs = confirmed_legs(bookings.filter(all_not_null(*ROUTE_KEYS, "departure_date")))
    legs = join_airport(legs, primary_airports, "origin", "country", "zone")
    legs = join_airport(legs, primary_airports, "destination", "country")
    market_keys = ["origin_country", "destination_country", "season", "weekday"]
    return (
        legs.filter(F.col("origin_zone").isNotNull())
        .withColumn("local_departure_date", local_date("departure_date", "origin_zone"))
        .withColumns(calendar_labels("local_departure_date"))
        .groupBy("operating_airline", *market_keys)
        .agg(F.count("*").alias("passengers"))
        .withColumn("market_share", share_of_group("passengers", *market_keys))
    )


def route_volumes(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate passengers, flights and passenger-kilometres per airline and directed route."""
    routes = (
        confirmed_legs(bookings.filter(all_not_null(*ROUTE_KEYS)))
        .groupBy(*AIRLINE_ROUTE_KEYS)
        .agg(
            F.count("*").alias("passengers"),
            F.count_distinct("departure_date").alias("flights"),
        )
    )
    return with_distance(routes, airports).select(
        *AIRLINE_ROUTE_KEYS,
        "passengers",
        "flights",
        "distance_km",
        (F.col("passengers") * F.col("distance_km")).alias("passenger_km"),
        share_of_group("passengers", *ROUTE_KEYS).alias("route_share"),
    )
