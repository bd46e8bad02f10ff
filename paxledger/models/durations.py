"""Predict flight durations, used to estimate missing arrival times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxledger.analytics.airports import join_airport, deduplicate_by_code
from paxledger.analytics.legs import FLIGHT_KEYS, ROUTE_KEYS
from paxledger.functions.columns import all_not_null
from paxledger.functions.geo import great_circle_km
from paxledger.functions.times import DAY, MINUTE, SECOND, micros_between, utc_midnight
from paxledger.models.regression import linear_predictor, fit_ridge
from paxledger.operators.medians import median_summary
from paxledger.sources.scratch import MaterializedResult

MIN_FLIGHT_MINUTES = 15.0
# The heuristic baseline used as the regression's prior.
_PRIOR_WEIGHT_IN_ROUTES = 1.0
_GROUND_MINUTES = 40.0
_CRUISE_KM_PER_MINUTE = 13.5


def predict_durations(
    bookings: DataFrame, airports: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Predict durations for departures on or after ``cutoff``, and earlier ones missing a duration.

    Routes flown before the cutoff use their historical median duration. Other routes use a
    regression on distance and heading, since eastbound flights have a tailwind. ``actual_minutes``
    is the median of the plausible durations recorded for a flight.
    """
    flights = MaterializedResult(_build_flight_features(bookings, airports)).rows
    is_training = (F.col("departure_date") < utc_midnight(cutoff)) & all_not_null(
        "actual_minutes"
    )
    routes = MaterializedResult(
        flights.filter(is_training)
        .groupBy(*ROUTE_KEYS, "km", "eastward_km")
        .agg(F.percentile_approx("actual_minutes", 0.5).alias("usual_minutes"))
    ).rows
    model_minutes = F.greatest(_fit_geographic_model(routes), F.lit(MIN_FLIGHT_MINUTES))
    return (
        flights.filter(~is_training)
        .join(routes.select(*ROUTE_KEYS, "usual_minutes"), ROUTE_KEYS, "left")
        .withColumn("predicted_minutes", F.coalesce("usual_minutes", model_minutes))
        .select(*FLIGHT_KEYS, "actual_minutes", "predicted_minutes")
    )


def _build_flight_features(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    duration = micros_between("departure_date", "arrival_date")
    durations_df = (
        bookings.filter(all_not_null("departure_date"))
        .filter(F.col("origin_airport") != F.col("destination_airport"))
        .withColumn("duration", F.when(duration.between(1, DAY), duration))
    )
    flights = median_summary(durations_df, FLIGHT_KEYS, "duration", SECOND // 4)
    unique_airports = deduplicate_by_code(airports)
    for role in ("origin", "destination"):
        flights = join_airport(flights, unique_airports, role, "position")
    origin = F.col("origin_position")
    destination = F.col("destination_position")
    km = great_circle_km(origin, destination)
    heading = F.signum(F.sin(F.radians(destination["longitude"] - origin["longitude"])))
    return flights.select(
        *FLIGHT_KEYS,
        (F.col("median") / MINUTE).alias("actual_minutes"),
        km.alias("km"),
        (km * heading).alias("eastward_km"),
    )


def _fit_geographic_model(routes: DataFrame) -> Column:
    """Fit a ridge regression to the baseline's residuals and return the corrected prediction."""
    baseline = _GROUND_MINUTES + F.col("km") / _CRUISE_KM_PER_MINUTE
    terms = [F.lit(1.0), F.col("km") / 1000, F.col("eastward_km") / 1000]
    penalties = [_PRIOR_WEIGHT_IN_ROUTES] * len(terms)
    coefficients = fit_ridge(
        routes, terms, F.col("usual_minutes") - baseline, penalties
    )
    return baseline + linear_predictor(terms, coefficients)
