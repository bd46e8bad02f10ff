"""Sessionize each passenger's confirmed legs into journeys of connecting flights.

A leg is a connection if it departs from the previous leg's destination within ``MAX_LAYOVER`` of
that leg's arrival and does not return to that leg's origin. Any other leg starts a new journey.
Legs with a null airport or timestamp are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxledger.analytics.airports import (
    filter_by_country,
    join_airport,
    deduplicate_by_code,
)
from paxledger.analytics.destinations import HOME_MARKET, Market
from paxledger.analytics.legs import LEG_KEYS, ROUTE_KEYS, confirmed_legs_with_arrival
from paxledger.functions.columns import all_not_null
from paxledger.functions.times import DAY, HOUR, MINUTE, SECOND, micros_between, season
from paxledger.functions.zones import local_date
from paxledger.operators.medians import median_summary
from paxledger.operators.timeline import (
    TimelineTransform,
    Timeline,
    transform_timelines,
)

MAX_LAYOVER = DAY
TIGHT_LAYOVER = HOUR
MAX_STAY = 60 * DAY

_TIME_COLUMNS = ["departure_date", "arrival_date"]
_TRAVEL_ORDER = Timeline(
    ["uci"], _TIME_COLUMNS, ties=[*ROUTE_KEYS, "operating_airline"]
)


def journeys(bookings: DataFrame) -> DataFrame:
    """Return one row per journey, numbered per passenger, with its endpoints and ``itinerary``."""
    return _apply_in_travel_order(bookings, _group_into_journeys)


def transfer_summary(bookings: DataFrame) -> DataFrame:
    """Summarize connections and layover minutes per transfer airport and airline pair."""
    group_keys = ["transfer_airport", "inbound_airline", "outbound_airline"]
    layover = F.col("layover")
    transfers = (
        _apply_in_travel_order(bookings, _with_layover)
        .filter(layover.isNotNull())
        .select(
            "origin_airport", "previous.operating_airline", "operating_airline", layover
        )
        .toDF(*group_keys, "layover")
    )
    is_tight = (layover < TIGHT_LAYOVER).cast("int")
    return median_summary(
        transfers,
        group_keys,
        "layover",
        SECOND // 4,
        tight=is_tight,
        minutes=layover / MINUTE,
    ).select(
        *group_keys,
        F.col("count").alias("connections"),
        F.col("tight").alias("tight_connections"),
        (F.col("minutes") / F.col("count")).alias("average_layover"),
        (F.col("median") / MINUTE).alias("median_layover"),
    )


def stay_summary(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Summarize round-trip length of stay, in local nights, per country and arrival season."""
    stays = _apply_in_travel_order(bookings, _find_stays)
    arrival_date, departure_date = (
        local_date(column, "destination_zone") for column in ("arrived", "left")
    )
    return (
        join_airport(
            stays, deduplicate_by_code(airports), "destination", "country", "zone"
        )
        .filter(F.col("destination_zone").isNotNull())
        .withColumn("nights", F.datediff(departure_date, arrival_date))
        .groupBy("destination_country", season(arrival_date).alias("season"))
        .agg(
            F.count("*").alias("stays"),
            F.avg("nights").alias("average_nights"),
            # The median keeps one counter per distinct value, and MAX_STAY limits that to about 60.
            F.median("nights").alias("median_nights"),
        )
    )


def missing_direct_routes(
    bookings: DataFrame, airports: DataFrame, market: Market = HOME_MARKET
) -> DataFrame:
    """Find connecting routes from the origin country that the airline does not fly direct."""
    primary_airports = deduplicate_by_code(airports)
    origin_airports = filter_by_country(primary_airports, market.origin_country)
    direct_routes = (
        _timed_legs(join_airport(bookings, origin_airports, "origin"))
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.count("*").alias("direct_legs"),
            F.bool_or(F.col("operating_airline") == market.airline).alias("is_flown"),
        )
    )
    unserved_routes = (
        join_airport(journeys(bookings), origin_airports, "origin")
        .filter(
            (F.col("legs") > 1)
            & (F.col("origin_airport") != F.col("destination_airport"))
        )
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.count("*").alias("journeys"),
            F.count_distinct("uci").alias("travellers"),
            F.avg("legs").alias("average_legs"),
        )
        .join(direct_routes, ROUTE_KEYS, "left")
        .filter(~F.col("is_flown").eqNullSafe(True))
    )
    # The global window has at most one row per known airport pair, regardless of booking volume.
    demand_rank = F.rank().over(Window.orderBy(F.desc("journeys")))
    return join_airport(
        unserved_routes, primary_airports, "destination", "country"
    ).select(
        *ROUTE_KEYS,
        "destination_country",
        "journeys",
        "travellers",
        "average_legs",
        F.coalesce("direct_legs", F.lit(0)).alias("rival_direct_passengers"),
        demand_rank.alias("demand_rank"),
    )


def double_bookings(bookings: DataFrame) -> DataFrame:
    """Find confirmed legs that depart while the passenger is on ``overlapping_legs`` other legs.

    A sweep line avoids a self-join. Each leg adds one to a running count at departure and subtracts
    one at arrival, so the count at a departure is the number of legs in progress.
    """

    def count_active_legs(events: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.with_running_sum(events, "airborne", F.col("change"))

    leg_events = F.array(
        F.struct(F.col("departure_date").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("arrival_date").alias("moment"), F.lit(-1).alias("change")),
    )

    def explode_leg_events(df: DataFrame) -> DataFrame:
        legs = confirmed_legs_with_arrival(df).filter("arrival_date > departure_date")
        return legs.select("*", F.inline(leg_events))

    dated_bookings = bookings.filter(all_not_null("departure_date"))
    return (
        transform_timelines(
            dated_bookings,
            Timeline(["uci"], ["moment"]),
            count_active_legs,
            reduce=explode_leg_events,
        )
        .filter((F.col("change") == 1) & (F.col("airborne") > 1))
        .select(
            *LEG_KEYS, "arrival_date", (F.col("airborne") - 1).alias("overlapping_legs")
        )
    )


def _timed_legs(bookings: DataFrame) -> DataFrame:
    valid_bookings = bookings.filter(all_not_null(*ROUTE_KEYS, "departure_date"))
    return confirmed_legs_with_arrival(valid_bookings).filter(
        all_not_null("arrival_date")
    )


def _apply_in_travel_order(
    bookings: DataFrame, transform: TimelineTransform
) -> DataFrame:
    return transform_timelines(bookings, _TRAVEL_ORDER, transform, reduce=_timed_legs)


def _with_layover(legs: DataFrame, timeline: Timeline) -> DataFrame:
    """Add the ``previous`` leg and the ``layover`` after it, which is null unless they connect."""
    leg_fields = F.struct("operating_airline", *ROUTE_KEYS, "arrival_date")
    gap_micros = micros_between("previous.arrival_date", "departure_date")
    is_connection = (
        (F.col("origin_airport") == F.col("previous.destination_airport"))
        & (F.col("destination_airport") != F.col("previous.origin_airport"))
        & gap_micros.between(0, MAX_LAYOVER)
    )
    legs = timeline.with_previous(legs, "previous", leg_fields)
    return legs.withColumn("layover", F.when(is_connection, gap_micros))


def _group_into_journeys(legs: DataFrame, timeline: Timeline) -> DataFrame:
    is_journey_start = F.col("layover").isNull().cast("int")
    leg = F.struct(*_TIME_COLUMNS, *ROUTE_KEYS)
    first_leg, last_leg = F.min(leg), F.max(leg)
    # Only the itinerary needs collect_list, and Spark prunes it when that column is not selected.
    stops = F.sort_array(F.collect_list(leg))["destination_airport"]
    return (
        timeline.with_running_sum(
            _with_layover(legs, timeline), "journey_no", is_journey_start
        )
        .groupBy("uci", F.col("journey_no").cast("int").alias("journey_no"))
        .agg(
            first_leg["origin_airport"].alias("origin_airport"),
            last_leg["destination_airport"].alias("destination_airport"),
            first_leg["departure_date"].alias("departure_date"),
            last_leg["arrival_date"].alias("arrival_date"),
            F.count("*").cast("int").alias("legs"),
            F.concat_ws("-", first_leg["origin_airport"], stops).alias("itinerary"),
        )
    )


def _find_stays(legs: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the destination airport and ``arrived`` and ``left`` times of each round-trip stay."""
    legs = _with_layover(legs, timeline)
    journey_start = F.struct(
        *_TIME_COLUMNS, *ROUTE_KEYS, "operating_airline", "previous"
    )
    legs = timeline.with_running_max(
        legs, "start", F.when(F.col("layover").isNull(), journey_start)
    )
    legs = timeline.with_next(legs, "next_layover", F.col("layover"))
    last_legs = legs.filter(F.col("next_layover").isNull())
    turnaround_airport = F.col("start.origin_airport")
    return (
        timeline.with_previous(last_legs, "came_from", turnaround_airport)
        .filter(turnaround_airport == F.col("start.previous.destination_airport"))
        .filter(F.col("destination_airport") == F.col("came_from"))
        .select(
            turnaround_airport.alias("destination_airport"),
            F.col("start.previous.arrival_date").alias("arrived"),
            F.col("start.departure_date").alias("left"),
        )
        .filter(micros_between("arrived", "left").between(1, MAX_STAY))
    )
