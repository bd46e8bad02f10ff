"""Reconciliation audits that explain excluded and overcounted rows in the destination report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxledger.analytics.airports import (
    select_airport_attributes,
    filter_by_country,
    join_airport,
    deduplicate_by_code,
    with_primary_flag,
)
from paxledger.analytics.destinations import (
    REPORT_KEYS,
    HOME_MARKET,
    Market,
    with_calendar_labels,
    with_local_arrival,
)
from paxledger.analytics.legs import (
    LEG_KEYS,
    ROUTE_KEYS,
    is_confirmed,
    latest_row_sort_key,
)
from paxledger.functions.codes import CONFIRMED
from paxledger.functions.columns import all_not_null, first_failure, sum_if
from paxledger.functions.times import DateRange
from paxledger.operators.nearest import find_nearest_targets
from paxledger.schemas import BOOKINGS
from paxledger.sources.scratch import MaterializedResult


def code_audit(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Report each booked airport code's usage counts and match status in the airport dimension."""
    usage_counts = (
        bookings.select(
            F.posexplode(F.array(*ROUTE_KEYS)).alias("role", "airport_code")
        )
        .filter(F.col("airport_code").isNotNull())
        .groupBy("airport_code")
        .agg(
            F.count_if(F.col("role") == 0).alias("origin_rows"),
            F.count_if(F.col("role") == 1).alias("destination_rows"),
        )
    )
    finding = (
        F.when(F.min("airport_id") < F.max("airport_id"), "ambiguous")
        .when(F.count("*") > 1, "repeated")
        .when(F.count("zone") == 0, "no_zone")
        .otherwise("ok")
    )
    dimension_matches = (
        select_airport_attributes(airports, "airport_id", "country", "zone")
        .groupBy(F.col("code").alias("airport_code"))
        .agg(
            F.count("*").alias("airport_rows"),
            F.count_distinct("country").alias("countries"),
            finding.alias("finding"),
        )
    )
    unmatched_defaults = {"airport_rows": 0, "countries": 0, "finding": "unknown"}
    return usage_counts.join(dimension_matches, "airport_code", "left").fillna(
        unmatched_defaults
    )


def zone_suggestions(
    bookings: DataFrame, airports: DataFrame, market: Market = HOME_MARKET
) -> DataFrame:
    """Suggest a time zone for each booked destination that lacks a valid one.

    The suggestion comes from the nearest airport with a valid time zone. ``confirmed_rows`` counts
    arrivals on any airline. ``lost_passengers`` counts arrivals in the market, which the report
    would include if the time zone were populated.
    """
    primary_airports = MaterializedResult(deduplicate_by_code(airports)).rows
    confirmed_arrivals = bookings.filter(is_confirmed() & all_not_null("arrival_date"))
    is_home_origin = F.col("origin_country") == market.origin_country
    is_in_market = is_home_origin & (F.col("operating_airline") == market.airline)
    traffic = (
        join_airport(
            confirmed_arrivals, primary_airports, "origin", "country", how="left"
        )
        .groupBy(F.col("destination_airport").alias("code"))
        .agg(
            F.count("*").alias("confirmed_rows"),
            F.count_if(is_in_market).alias("lost_passengers"),
        )
    )
    airport_attributes = select_airport_attributes(
        primary_airports, "country", "zone", "position"
    )
    with_zone = airport_attributes.filter(all_not_null("zone"))
    without_zone = airport_attributes.filter(F.col("zone").isNull())
    zone_lookup = with_zone.select("code", "zone").toDF("nearest", "suggested_zone")
    nearest_zones = find_nearest_targets(without_zone, with_zone).join(
        zone_lookup, "nearest"
    )
    return (
        without_zone.join(traffic, "code")
        .join(nearest_zones, "code", "left")
        .select(
            F.col("code").alias("iata"),
            "country",
            "confirmed_rows",
            "lost_passengers",
            "suggested_zone",
            F.col("nearest").alias("taken_from"),
            "distance_km",
        )
    )


def exclusion_funnel(
    bookings: DataFrame,
    airports: DataFrame,
    date_range: DateRange,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Count all booking rows by outcome: ``counted``, or the first exclusion reason that applies.

    ``report_passengers`` is the counted rows' contribution to the report, including join fan-out
    from duplicate airport codes.
    """
    match_counts = (
        select_airport_attributes(airports, "country", "zone")
        .groupBy(F.col("code").alias("iata"))
        .agg(
            F.count_if(F.col("country") == market.origin_country).alias("at_home"),
            F.count("zone").alias("zoned"),
        )
    )
    enriched = join_airport(bookings, match_counts, "origin", "at_home", how="left")
    enriched = join_airport(enriched, match_counts, "destination", "zoned", how="left")
    origin_matches = F.col("origin_at_home")
    destination_matches = F.col("destination_zoned")
    exclusion_reason = first_failure(
        [
            (F.col("operating_airline") == market.airline, "other_airline"),
            (F.upper("booking_status") == CONFIRMED, "not_confirmed"),
            (is_confirmed(), "status_case"),
            (F.col("arrival_date").isNotNull(), "no_arrival"),
            (date_range.holds(F.col("arrival_date")), "out_of_range"),
            (origin_matches.isNotNull(), "unknown_origin"),
            (origin_matches > 0, "foreign_origin"),
            (destination_matches.isNotNull(), "unknown_destination"),
            (destination_matches > 0, "no_zone"),
        ]
    )
    joined_row_count = sum_if(
        F.col("outcome") == "counted", origin_matches * destination_matches
    )
    return (
        enriched.withColumn("outcome", F.coalesce(exclusion_reason, F.lit("counted")))
        .groupBy("outcome")
        .agg(
            F.count("*").alias("booking_rows"),
            joined_row_count.alias("report_passengers"),
        )
    )


def overcount(
    bookings: DataFrame, airports: DataFrame, market: Market = HOME_MARKET
) -> DataFrame:
    """Return ``reported`` passengers per country and the count after each of three corrections.

    ``single_airport`` resolves each code to one airport, ``distinct_rows`` also removes duplicate
    rows, and ``latest_only`` also keeps only the latest row per leg. Bookings are scanned once and
    aggregated to three counts per route before the airport joins can cause fan-out.
    """
    flagged_airports = with_primary_flag(airports)
    home_airports = filter_by_country(flagged_airports, market.origin_country)
    airline_bookings = bookings.filter(F.col("operating_airline") == market.airline)
    is_counted = is_confirmed() & F.col("arrival_date").isNotNull()
    routes = (
        join_airport(
            airline_bookings,
            filter_by_country(airports, market.origin_country),
            "origin",
            how="left_semi",
        )
        .groupBy(*BOOKINGS.names)
        .agg(F.count_if(is_counted).alias("copies"))
        .groupBy(*LEG_KEYS)
        .agg(
            F.sum("copies").alias("rows"),
            F.count_if(is_counted).alias("distinct"),
            F.min_by(is_counted, latest_row_sort_key("arrival_date"))
            .cast("int")
            .alias("latest"),
        )
        .groupBy(*ROUTE_KEYS)
        .agg(*(F.sum(name).alias(name) for name in ("rows", "distinct", "latest")))
    )
    routes = join_airport(routes, home_airports, "origin", "is_primary")
    routes = join_airport(
        routes, flagged_airports, "destination", "is_primary", "country", "zone"
    )
    is_primary_pair = F.col("origin_is_primary") & F.col("destination_is_primary")
    return (
        routes.filter(F.col("destination_zone").isNotNull() & (F.col("rows") > 0))
        .groupBy("destination_country")
        .agg(
            F.sum("rows").alias("reported"),
            sum_if(is_primary_pair, "rows").alias("single_airport"),
            sum_if(is_primary_pair, "distinct").alias("distinct_rows"),
            sum_if(is_primary_pair, "latest").alias("latest_only"),
        )
    )


def refresh_impact(
    bookings: DataFrame,
    stored_airports: DataFrame,
    delivered_airports: DataFrame,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Compare the report across two versions of the airport dimension in one pass over bookings."""
    airport_versions = stored_airports.withColumn("is_new", F.lit(False)).unionByName(
        delivered_airports.withColumn("is_new", F.lit(True))
    )
    airline_bookings = bookings.filter(
        is_confirmed() & (F.col("operating_airline") == market.airline)
    )
    home_departures = join_airport(
        airline_bookings,
        filter_by_country(airport_versions, market.origin_country),
        "origin",
        "is_new",
    )
    is_new = F.col("origin_is_new")
    return (
        with_calendar_labels(
            with_local_arrival(home_departures, airport_versions, "is_new")
        )
        .filter(is_new == F.col("destination_is_new"))
        .groupBy(*REPORT_KEYS)
        .agg(
            F.count_if(~is_new).alias("passengers_stored"),
            F.count_if(is_new).alias("passengers_delivered"),
        )
        .withColumn(
            "difference", F.col("passengers_delivered") - F.col("passengers_stored")
        )
    )
