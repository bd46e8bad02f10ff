"""Network planning: timetable connections and new destination selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxledger.analytics.airports import (
    select_airport_attributes,
    filter_by_country,
    join_airport,
    deduplicate_by_code,
)
from paxledger.analytics.destinations import HOME_MARKET, Market
from paxledger.analytics.legs import ROUTE_KEYS
from paxledger.analytics.network import (
    MIN_CONNECTION_TIME,
    catchment,
    filter_confirmed_route_rows,
)
from paxledger.functions.times import HOUR, MINUTE, micros_between, add_micros, utc_date
from paxledger.operators.nearest import find_targets_within_radius
from paxledger.sources.scratch import MaterializedResult

MAX_CONNECTION_TIME = 6 * HOUR

# Relative tolerance within which savings are treated as equal.
_TIE_TOLERANCE = 1e-9
_SAVINGS_COLUMNS = ("saved_passenger_km", "airports_closer", "passengers_closer")


def timetable_connections(
    bookings: DataFrame, airports: DataFrame, market: Market = HOME_MARKET
) -> DataFrame:
    """Summarize the airline's one-stop connections via its home country, whether booked or not.

    Bookings are first deduplicated to flights, which are self-joined on airport and time bucket.
    This spreads the hub's flights across many tasks and compares each arrival only with departures
    in the following hours.
    """
    flights = MaterializedResult(
        filter_confirmed_route_rows(bookings)
        .filter(F.col("operating_airline") == market.airline)
        .filter("arrival_date > departure_date")
        .select(*ROUTE_KEYS, "departure_date", "arrival_date")
        .distinct()
    ).rows

    def to_time_bucket(timestamp: Column | str) -> Column:
        return F.floor(F.unix_micros(timestamp) / MAX_CONNECTION_TIME)

    layover_bounds = MIN_CONNECTION_TIME, MAX_CONNECTION_TIME
    bucket_bounds = (
        to_time_bucket(add_micros("arrival_date", layover))
        for layover in layover_bounds
    )
    home_airports = filter_by_country(
        deduplicate_by_code(airports), market.origin_country
    )
    inbound = (
        join_airport(flights, home_airports, "destination")
        .withColumn("stretch", F.explode(F.sequence(*bucket_bounds)))
        .withColumnsRenamed(
            {"destination_airport": "transfer_airport", "arrival_date": "lands"}
        )
    )
    outbound = flights.withColumn(
        "stretch", to_time_bucket("departure_date")
    ).withColumnsRenamed(
        {"origin_airport": "transfer_airport", "departure_date": "leaves"}
    )
    duration_minutes = micros_between("departure_date", "arrival_date") / MINUTE
    return (
        inbound.join(outbound, ["transfer_airport", "stretch"])
        .filter(micros_between("lands", "leaves").between(*layover_bounds))
        .filter("origin_airport <> destination_airport")
        .groupBy("origin_airport", "transfer_airport", "destination_airport")
        .agg(
            F.count("*").alias("connections"),
            F.count_distinct(utc_date("departure_date")).alias("days_offered"),
            F.min(duration_minutes).alias("fastest_minutes"),
            F.avg(duration_minutes).alias("average_minutes"),
        )
    )


def best_new_destinations(
    bookings: DataFrame,
    airports: DataFrame,
    limit: int = 10,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Greedily select unserved airports that bring the network closest to competitors' passengers.

    The cost is the total passenger-kilometres from those passengers' destinations to the nearest
    served or selected airport. Each iteration selects the airport that reduces it most, breaking
    ties by smallest code, which lowers the marginal gain of nearby candidates. Selection stops
    early when no candidate reduces the cost.

    An airport only benefits from candidates closer than its nearest served airport, so those pairs
    are computed once and each iteration is a single aggregation over them.
    """
    candidates = MaterializedResult(
        catchment(bookings, airports, market)
        .filter(F.col("distance_km").isNotNull())
        .withColumnRenamed("iata", "code")
        .join(
            select_airport_attributes(deduplicate_by_code(airports), "position"), "code"
        )
    ).rows
    demand = candidates.filter(F.col("rival_passengers") > 0)
    selected_codes = _select_destinations_greedily(
        MaterializedResult(
            find_targets_within_radius(demand, candidates, "distance_km")
        ).rows,
        limit,
    )

    selection_order = F.lit(selected_codes).cast("array<string>")
    selected_airports = candidates.filter(F.col("code").isin(selected_codes))
    selection_window = Window.partitionBy("code").orderBy("pick_no")
    preceding_window = selection_window.rowsBetween(Window.unboundedPreceding, -1)
    selected_pairs = find_targets_within_radius(
        candidates.drop("country"), selected_airports, "distance_km"
    ).withColumn(
        "pick_no", F.array_position(selection_order, F.col("target")).cast("int")
    )
    return (
        _compute_savings(
            selected_pairs, F.min("target_km").over(preceding_window), "pick_no"
        )
        .join(selected_airports.select(F.col("code").alias("iata"), "country"), "iata")
        .select("pick_no", "iata", "country", *_SAVINGS_COLUMNS)
    )


def _select_destinations_greedily(pairs: DataFrame, limit: int) -> list[str]:
    selected_codes: list[str] = []
    saved_passenger_km = F.col("saved_passenger_km")
    while len(selected_codes) < limit:
        nearest_selected_km = F.min(
            F.when(F.col("target").isin(selected_codes), F.col("target_km"))
        )
        savings = _compute_savings(
            pairs, nearest_selected_km.over(Window.partitionBy("code"))
        )
        # An unpartitioned window is acceptable here: there is only one row per candidate.
        is_best = saved_passenger_km >= F.max(saved_passenger_km).over(
            Window.partitionBy()
        ) * (1 - _TIE_TOLERANCE)
        (best_code,) = (
            savings.withColumn("best", is_best)
            .filter("best")
            .agg(F.min("iata"))
            .first()
        )
        if best_code is None:
            break
        selected_codes.append(best_code)
    return selected_codes


def _compute_savings(
    pairs: DataFrame, nearest_selected_km: Column, *group_keys: str
) -> DataFrame:
    """Sum each target's savings over airports closer to it than to any served or selected one."""
    gain = F.col("gain")
    passengers = F.col("rival_passengers")
    totals = F.sum(gain * passengers), F.count("*"), F.sum(passengers)
    return (
        pairs.withColumn(
            "gain", F.least("distance_km", nearest_selected_km) - F.col("target_km")
        )
        .filter(gain > 0)
        .groupBy(*group_keys, F.col("target").alias("iata"))
        .agg(
            *(
                total.alias(name)
                for total, name in zip(totals, _SAVINGS_COLUMNS, strict=True)
            )
        )
    )
