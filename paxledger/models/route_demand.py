"""Passenger demand estimates for potential new routes.

A gravity model, fitted on all airlines' existing routes, predicts traffic from the airline's
strength at the origin, destination size, distance and competition. Each feature excludes the
route's own passengers (leave-one-out), so it is comparable between existing and new routes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxledger.analytics.airports import (
    filter_by_country,
    join_airport,
    deduplicate_by_code,
)
from paxledger.analytics.destinations import HOME_MARKET, Market
from paxledger.analytics.legs import AIRLINE_ROUTE_KEYS, ROUTE_KEYS, confirmed_legs
from paxledger.functions.columns import all_not_null
from paxledger.functions.geo import great_circle_km
from paxledger.functions.times import SEASONS, WEEKDAYS, calendar_labels, utc_date
from paxledger.functions.zones import local_date
from paxledger.models.regression import linear_predictor, fit_poisson
from paxledger.sources.scratch import MaterializedResult

_GRAVITY_TERMS = ("strength", "attraction", "competition", "remoteness", "is_domestic")
# A route with traffic on this many days gets 50% weight, as it is equally likely to be a mistyped
# code or a real service.
_DOUBTFUL_DAYS = 3
# Shrink the feature coefficients until there is enough data to support them, but leave the
# intercept effectively unpenalized.
_LEVEL_PENALTY, _TERM_PENALTY = 1e-6, 10.0
# Prior strength: the passenger count at which a country's own season/weekday mix gets 50% weight.
_CALENDAR_PRIOR_PASSENGERS = 500


def new_route_demand(
    bookings: DataFrame,
    airports: DataFrame,
    market: Market = HOME_MARKET,
    base: str | None = None,
) -> DataFrame:
    """Estimate yearly passengers on each route the airline could open from the origin country.

    Candidates pair the airline's existing origins in that country, or only ``base`` if given, with
    every destination served by any airline. ``yearly_passengers`` is the route total, and
    ``estimated_passengers`` is its breakdown by departure season and weekday.
    """
    unique_airports = deduplicate_by_code(airports)
    traffic = MaterializedResult(
        aggregate_daily_route_traffic(bookings, unique_airports)
    ).rows
    routes = aggregate_route_totals(traffic)
    airline_routes = routes.filter(F.col("operating_airline") == market.airline)
    market_routes = join_airport(
        airline_routes,
        filter_by_country(unique_airports, market.origin_country),
        "origin",
    )
    origins = (
        market_routes.filter(F.col("origin_airport") == base) if base else market_routes
    )
    candidates = (
        routes.select("destination_airport")
        .distinct()
        .withColumn("origins", origins.agg(F.collect_set("origin_airport")).scalar())
        .select("destination_airport", F.explode("origins").alias("origin_airport"))
        .filter(F.col("origin_airport") != F.col("destination_airport"))
        .withColumn("operating_airline", F.lit(market.airline))
        .join(airline_routes, AIRLINE_ROUTE_KEYS, "left_anti")
        .withColumns({"passengers": F.lit(0), "days": F.lit(0)})
    )
    route_features = MaterializedResult(
        with_gravity_terms(routes.unionByName(candidates), unique_airports)
    ).rows
    yearly_passengers = fit_gravity(route_features) / _estimate_effective_years(traffic)
    return (
        route_features.filter(F.col("passengers") == 0)
        .join(_season_weekday_shares(traffic), "destination_country")
        .select(
            *ROUTE_KEYS,
            "destination_country",
            "season",
            "weekday",
            "distance_km",
            yearly_passengers.alias("yearly_passengers"),
            (yearly_passengers * F.col("share")).alias("estimated_passengers"),
        )
    )


def aggregate_daily_route_traffic(
    bookings: DataFrame, unique_airports: DataFrame
) -> DataFrame:
    """Count confirmed legs between known airports, per airline, route and local ``day``."""
    legs = confirmed_legs(
        bookings.filter(all_not_null("departure_date")).filter(
            "origin_airport <> destination_airport"
        )
    )
    legs = join_airport(legs, unique_airports, "origin", "zone")
    legs = join_airport(legs, unique_airports, "destination", "country")
    day = F.coalesce(
        local_date("departure_date", "origin_zone"), utc_date("departure_date")
    )
    return (
        legs.withColumn("day", day)
        .groupBy(*AIRLINE_ROUTE_KEYS, "destination_country", "day")
        .agg(F.count("*").alias("passengers"))
    )


def aggregate_route_totals(traffic: DataFrame) -> DataFrame:
    aggregates = F.sum("passengers").alias("passengers"), F.count("*").alias("days")
    return traffic.groupBy(*AIRLINE_ROUTE_KEYS).agg(*aggregates)


def with_gravity_terms(routes: DataFrame, unique_airports: DataFrame) -> DataFrame:
    """Add the model features and a sample ``weight``. The windows hold one row per route.

    All flown routes are used for training, with more weight on those that resemble a new route from
    a base: regular services departing from the endpoint where the airline is stronger.
    """

    def log_other_passengers(*keys: str) -> Column:
        return F.log1p(
            F.sum("passengers").over(Window.partitionBy(*keys)) - F.col("passengers")
        )

    for role in ("origin", "destination"):
        routes = join_airport(routes, unique_airports, role, "country", "position")
    distance = great_circle_km(F.col("origin_position"), F.col("destination_position"))
    strength = log_other_passengers("operating_airline", "origin_airport")
    is_domestic = F.col("origin_country") == F.col("destination_country")
    terms = (
        strength,
        log_other_passengers("destination_airport"),
        log_other_passengers(*ROUTE_KEYS),
        F.log1p(distance),
        is_domestic.cast("double"),
    )
    outbound_weight = 1 / (
        1
        + F.exp(
            log_other_passengers("operating_airline", "destination_airport") - strength
        )
    )
    regularity_weight = F.pow("days", 2) / (F.pow("days", 2) + _DOUBTFUL_DAYS**2)
    features = dict(zip(_GRAVITY_TERMS, terms, strict=True))
    return routes.withColumns(
        {
            "distance_km": distance,
            **features,
            "weight": outbound_weight * regularity_weight,
        }
    )


def fit_gravity(routes: DataFrame) -> Column:
    """Fit a Poisson regression of ``passengers`` on the terms, and return its prediction."""
    terms = [F.lit(1.0), *map(F.col, _GRAVITY_TERMS)]
    penalties = [_LEVEL_PENALTY, *[_TERM_PENALTY] * len(_GRAVITY_TERMS)]
    coefficients = fit_poisson(
        routes, terms, F.col("passengers"), penalties, F.col("weight")
    )
    return F.exp(linear_predictor(terms, coefficients))


def _estimate_effective_years(traffic: DataFrame) -> float:
    """Estimate years of history from total traffic and the passenger-weighted monthly volume.

    Unlike the span from the first date to the last, this is robust to outlier dates.
    """
    monthly = traffic.groupBy(F.trunc("day", "month")).agg(
        F.sum("passengers").alias("volume")
    )
    (effective_months,) = monthly.agg(
        F.pow(F.sum("volume"), 2) / F.sum(F.pow("volume", 2))
    ).first()
    return (effective_months or 1) / 12


def _season_weekday_shares(traffic: DataFrame) -> DataFrame:
    """Return each country's smoothed passenger share for all 28 season/weekday combinations."""
    keys = ["destination_country", "season", "weekday"]
    cells = (
        traffic.select("destination_country")
        .distinct()
        .withColumn("season", F.explode(F.lit(list(SEASONS))))
        .withColumn("weekday", F.explode(F.lit(list(WEEKDAYS))))
        .withColumn("passengers", F.lit(0))
        .unionByName(
            traffic.withColumns(calendar_labels("day")).select(*keys, "passengers")
        )
        .groupBy(*keys)
        .agg(F.sum("passengers").alias("passengers"))
        .withColumn(
            "everywhere",
            F.sum("passengers").over(Window.partitionBy("season", "weekday")),
        )
    )
    window = Window.partitionBy("destination_country")
    prior = (
        _CALENDAR_PRIOR_PASSENGERS
        * F.col("everywhere")
        / F.sum("everywhere").over(window)
    )
    total = F.sum("passengers").over(window) + _CALENDAR_PRIOR_PASSENGERS
    return cells.select(*keys, ((F.col("passengers") + prior) / total).alias("share"))
