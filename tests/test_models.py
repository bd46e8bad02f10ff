"""Tests for model accuracy on held-out data, data leakage, and edge-case or missing input."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paxledger.analytics.airports import deduplicate_by_code
from paxledger.analytics.legs import ROUTE_KEYS
from paxledger.functions.times import DateRange
from paxledger.models import route_demand
from paxledger.models.cancellations import predict_cancellation_risk
from paxledger.models.durations import predict_durations
from paxledger.models.forecast import forecast_daily_passengers
from paxledger.models.recommendations import recommend_countries
from paxledger.plans import learning
from paxledger.plans.common_sql import LEG_KEY, WITH_TABLES
from paxledger.plans.dates import TRAINING_CUTOFF
from paxledger.sources.dataset import read_bookings_and_airports, table_path
from paxledger.sources.scratch import MaterializedResult
from tests.builders import (
    AIRPORTS,
    airport,
    make_arrow_table,
    at,
    booking,
    make_df,
    write_dataset,
)
from tests.compare import assert_same_rows, connect_duckdb, to_tuples

CUTOFF = at("2019-10-01")
IS_BEFORE_CUTOFF = "departure_date < TIMESTAMPTZ '2019-10-01 00:00:00+00'"
DAILY_SCHEMA = "local_arrival_date date, destination_country string, passengers bigint"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.1"


def run_reference_sql(data_dir, sql):
    return to_tuples(
        connect_duckdb(data_dir).sql(f"{WITH_TABLES} {sql}").to_arrow_table()
    )


def checked_forecasts(spark, data_dir):
    """Validate forecast invariants and return the forecasts and the actual daily counts."""
    sql = """SELECT destination_country, local_arrival_date, count(*)
        FROM reported GROUP BY ALL"""
    daily_counts = Counter(
        {row[:2]: row[2] for row in run_reference_sql(data_dir, sql)}
    )
    forecasts = to_tuples(learning.forecast_country_demand(spark, data_dir))
    assert len(forecasts) == 91 * len(
        {country for country, day in daily_counts if day.year < 2020}
    )
    for country, day, actual, forecast in forecasts:
        assert actual == daily_counts[country, day] and 0 <= forecast < math.inf
    return forecasts, daily_counts


def checked_risks(spark, data_dir):
    """Validate the scored legs and return them with the pre-cutoff cancellation rate."""
    sql = f"""SELECT {LEG_KEY}, first(status ORDER BY event_time DESC) = 'CANCELLED'
        FROM status_observations WHERE departure_date IS NOT NULL GROUP BY ALL"""
    legs = run_reference_sql(data_dir, sql)
    scores = learning.predict_cancellations(spark, data_dir).toArrow()
    assert_same_rows(
        [row[:-1] for row in to_tuples(scores)],
        [leg for leg in legs if leg[4] >= CUTOFF],
    )
    assert all(0 <= risk <= 1 for risk in scores["cancel_probability"].to_pylist())
    return scores.to_pandas(), np.mean([leg[-1] for leg in legs if leg[4] < CUTOFF])


def checked_durations(spark, data_dir):
    sql = f"""SELECT operating_airline, origin_airport, destination_airport, departure_date,
            median(minutes) FILTER (minutes > 0 AND minutes <= 1440) AS actual
        FROM (SELECT *, (epoch_us(arrival_date) - epoch_us(departure_date)) / 60e6 AS minutes
              FROM bookings)
        JOIN places o ON o.iata = origin_airport JOIN places d ON d.iata = destination_airport
        WHERE o.iata <> d.iata AND departure_date IS NOT NULL
        GROUP BY ALL HAVING actual IS NULL OR NOT {IS_BEFORE_CUTOFF}"""
    predictions = to_tuples(learning.estimate_missing_arrivals(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in predictions], run_reference_sql(data_dir, sql)
    )
    assert all(0 < predicted < math.inf for *_, predicted in predictions)
    return predictions


def checked_segments(spark, data_dir):
    sql = """SELECT uci, avg(age),
            avg(greatest(epoch_us(departure_date) - epoch_us(event_time), 0) / 86400e6),
            count(DISTINCT departure_date)
        FROM (SELECT DISTINCT * FROM bookings) WHERE booking_status = 'CONFIRMED'
            AND departure_date IS NOT NULL AND age BETWEEN 0 AND 150 GROUP BY uci"""
    assignments = to_tuples(learning.traveller_segments(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in assignments], run_reference_sql(data_dir, sql)
    )
    assert {segment for *_, segment in assignments} == {1, 2, 3, 4, 5}
    return assignments


def checked_suggestions(spark, data_dir):
    """Validate recommendations and return hit counts for the model and a popularity baseline.

    A hit is a traveller who flew to a recommended country on or after the cutoff.
    """
    sql = f"""SELECT DISTINCT uci, country, {IS_BEFORE_CUTOFF} FROM bookings
        JOIN places ON iata = destination_airport
        WHERE booking_status = 'CONFIRMED' AND departure_date IS NOT NULL"""
    train_visits = defaultdict(set)
    test_visits = defaultdict(set)
    recommendations = defaultdict(list)
    for uci, country, is_before_cutoff in run_reference_sql(data_dir, sql):
        (train_visits if is_before_cutoff else test_visits)[uci].add(country)
    popularity = Counter(
        country for countries in train_visits.values() for country in countries
    )
    ranked_countries = sorted(
        popularity, key=lambda country: (-popularity[country], country)
    )
    for uci, *recommendation in sorted(
        to_tuples(learning.recommend_destinations(spark, data_dir))
    ):
        recommendations[uci].append(recommendation)

    assert set(recommendations) <= set(train_visits)
    hits = baseline_hits = 0
    for uci, visited in train_visits.items():
        unvisited = [country for country in ranked_countries if country not in visited]
        countries = {country for _, country, _ in recommendations[uci]}
        scores = [score for *_, score in recommendations[uci]]
        assert [rank for rank, *_ in recommendations[uci]] == [1, 2, 3][
            : len(unvisited)
        ]
        assert len(countries) == len(scores) and countries <= set(unvisited)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
        hits += bool(countries & test_visits[uci])
        baseline_hits += bool(set(unvisited[:3]) & test_visits[uci])
    return hits, baseline_hits


@pytest.mark.parametrize(
    "check",
    [
        checked_forecasts,
        checked_risks,
        checked_durations,
        checked_segments,
        checked_suggestions,
    ],
)
def test_models_handle_edge_cases(spark, awkward_data, check):
    check(spark, awkward_data)


def compute_totals(spark, data_dir):
    queries = learning.forecast_country_demand, learning.estimate_new_route_demand
    return [
        sum(query(spark, data_dir).toArrow().columns[-1].to_pylist())
        for query in queries
    ]


@pytest.fixture(scope="module")
def demand_totals(spark, data_dir):
    return compute_totals(spark, data_dir)


def test_forecast_beats_last_year_and_the_yearly_mean(spark, data_dir):
    assert_beats_last_year_and_the_yearly_mean(spark, data_dir)


def assert_beats_last_year_and_the_yearly_mean(spark, data_dir):
    forecasts, daily_counts = checked_forecasts(spark, data_dir)
    means = Counter()
    for (country, day), count in daily_counts.items():
        means[country] += count / 365 * (day.year == 2019)
    squared_errors = np.zeros(3)
    for country, day, actual, forecast in forecasts:
        last_year = daily_counts[country, day - dt.timedelta(364)]
        squared_errors += (
            actual - np.array([forecast, last_year, means[country]])
        ) ** 2
    assert squared_errors[0] < min(squared_errors[1:])


@pytest.mark.parametrize("growth", [0.4, 1.2, 2.0])
def test_forecast_fits_trend_seasonality_and_weekday_without_leakage(spark, growth):
    def simulate_demand(day, phase):
        seasonality = 1 + 0.3 * math.cos(2 * math.pi * (day.month - phase) / 12)
        trend = growth ** ((day - start).days / 364)
        return 500 * seasonality * trend * (1.4 if day.weekday() == phase else 1)

    start = dt.date(2020, 1, 1)
    phases = {"North": 1, "South": 6}
    history = [start - dt.timedelta(days_ago) for days_ago in range(1, 731)]
    rows = [
        (day, name, round(simulate_demand(day, phases[name])))
        for day in history
        for name in phases
    ]
    rows += [(start, "North", 10**9), (start, "No history", 5)]
    horizon = DateRange(start, dt.date(2020, 3, 31))
    forecasts = to_tuples(
        forecast_daily_passengers(spark.createDataFrame(rows, DAILY_SCHEMA), horizon)
    )
    assert len(forecasts) == 2 * 91
    for country, day, _, forecast in forecasts:
        assert forecast == pytest.approx(
            simulate_demand(day, phases[country]), rel=0.15
        )


def test_cancellation_risk_meets_auc_and_brier_score_targets(spark, data_dir):
    scores, base_rate = checked_risks(spark, data_dir)
    labels = scores.cancelled
    risk = scores.cancel_probability
    auc = (risk.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    assert auc >= 0.66
    assert ((risk - labels) ** 2).mean() < ((base_rate - labels) ** 2).mean()


def test_cancellation_risk_ignores_scored_leg_status_and_later_events(spark, data_root):
    bookings_df, airports_df = read_bookings_and_airports(spark, f"{data_root}/sf0.001")
    is_scored = F.col("departure_date") >= F.lit(CUTOFF)
    status = F.when(is_scored, "CANCELLED").otherwise(F.col("booking_status"))
    future_values = {
        "event_time": F.lit(at("2030-01-01")),
        "age": F.lit(1),
        "passenger_type": F.lit("INF"),
    }
    modified_df = bookings_df.withColumn("booking_status", status).union(
        bookings_df.where(is_scored).withColumns(future_values)
    )
    expected_df, actual_df = (
        predict_cancellation_risk(df, airports_df, TRAINING_CUTOFF).drop("cancelled")
        for df in (bookings_df, modified_df)
    )
    risks = {row[:-1]: row[-1] for row in to_tuples(expected_df)}
    assert {row[:-1]: row[-1] for row in to_tuples(actual_df)} == pytest.approx(
        risks, abs=1e-6
    )


def median_error(flights):
    return np.median(
        [abs(actual - predicted) for *_, actual, predicted in flights if actual]
    )


def test_duration_median_error_is_within_tolerance(spark, data_dir):
    assert median_error(checked_durations(spark, data_dir)) <= 15


def test_duration_model_generalizes_to_unseen_routes(spark, data_root):
    bookings_df, airports_df = read_bookings_and_airports(spark, f"{data_root}/sf0.01")
    is_train_route = F.col("origin_airport") < F.col("destination_airport")
    disjoint_df = bookings_df.where(
        is_train_route == (F.col("departure_date") < F.lit(CUTOFF))
    )
    predictions = to_tuples(
        predict_durations(disjoint_df, airports_df, TRAINING_CUTOFF)
    )
    assert 0 < median_error(predictions) <= 15


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    assignments = checked_segments(spark, data_dir)
    ages, lead_days, flight_counts, segments = np.array(
        [row[1:] for row in assignments]
    ).T
    points = np.column_stack([ages, np.log1p(lead_days), np.log(flight_counts)])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(1, 6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == segments).mean() >= 0.97
    assert ((points - centroids[segments.astype(int) - 1]) ** 2).sum() <= 0.5 * (
        points**2
    ).sum()


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    hits, baseline_hits = checked_suggestions(spark, data_dir)
    assert hits > baseline_hits


def test_gravity_model_generalizes_to_unseen_routes(spark, data_dir):
    bookings_df, airports_df = read_bookings_and_airports(spark, data_dir)
    unique_airports_df = deduplicate_by_code(airports_df)
    totals_df = route_demand.aggregate_route_totals(
        route_demand.aggregate_daily_route_traffic(bookings_df, unique_airports_df)
    )
    routes_df = MaterializedResult(
        route_demand.with_gravity_terms(totals_df, unique_airports_df)
    ).rows
    is_home_departure = "operating_airline = 'KL' AND origin_country = 'Netherlands'"
    is_first_fold = F.col("destination_airport") < "N"
    pairs = []
    for is_held_out in (is_first_fold, ~is_first_fold):
        prediction = route_demand.fit_gravity(routes_df.where(~is_held_out))
        test_df = (
            routes_df.where(is_held_out).where(is_home_departure).where("days >= 3")
        )
        pairs += to_tuples(test_df.select("passengers", prediction))
    actual, predicted = np.array(pairs).T

    def compute_deviance(estimate):
        return (actual * np.log(actual / estimate) - actual + estimate).sum()

    assert compute_deviance(predicted) < 0.5 * compute_deviance(actual.mean())


def test_new_routes_are_unserved_and_estimates_sum_to_yearly_total(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    routes_sql = """SELECT origin_airport, destination_airport FROM held_legs
        WHERE operating_airline = 'KL' AND departure_date IS NOT NULL"""
    estimates = (
        learning.estimate_new_route_demand(spark, data_dir).toArrow().to_pandas()
    )
    routes = estimates.groupby(["origin_airport", "destination_airport"])
    assert len(routes) > 100 and not set(routes.groups) & set(
        run_reference_sql(data_dir, routes_sql)
    )
    origins_sql = f"""SELECT DISTINCT origin_airport FROM ({routes_sql})
        JOIN places o ON o.iata = origin_airport JOIN places d ON d.iata = destination_airport
        WHERE o.country = 'Netherlands' AND o.iata <> d.iata"""
    assert {(origin,) for origin in estimates.origin_airport} == set(
        run_reference_sql(data_dir, origins_sql)
    )
    assert (routes.size() == 28).all() and (estimates.estimated_passengers > 0).all()
    assert np.allclose(
        routes.estimated_passengers.sum(), routes.yearly_passengers.first()
    )


@pytest.mark.parametrize("year", [1, 1970, 9999])
def test_demand_models_are_robust_to_outlier_date(
    spark, data_dir, tmp_path, demand_totals, year
):
    bookings, airports = (
        pq.read_table(table_path(data_dir, n)) for n in ("bookings", "airports")
    )
    route = run_reference_sql(
        data_dir,
        "SELECT origin_airport, destination_airport FROM reported ORDER BY ALL",
    )[0]
    dates = {"departure_date": f"{year:04}-01-05", "arrival_date": f"{year:04}-01-06"}
    outlier = make_arrow_table(
        "bookings", [booking(**dict(zip(ROUTE_KEYS, route, strict=True)), **dates)]
    )
    modified_dir = write_dataset(tmp_path)
    booking_tables = [bookings.cast(outlier.schema), outlier]
    pq.write_table(
        pa.concat_tables(booking_tables), table_path(modified_dir, "bookings")
    )
    pq.write_table(airports, table_path(modified_dir, "airports"))
    assert_beats_last_year_and_the_yearly_mean(spark, modified_dir)
    assert compute_totals(spark, modified_dir) == pytest.approx(demand_totals, rel=0.01)


@pytest.mark.parametrize("sizes", [(1, 2), (9, 10), (19, 20)])
def test_estimates_are_stable_when_one_route_is_added(spark, sizes):
    def compute_estimates(route_count):
        destinations = [
            airport(10 + n, f"X{n:02}", "Peru", "UTC", 0, 20 + n)
            for n in range(route_count)
        ]
        days = [f"2019-05-2{digit}" for digit in range(9)]
        bookings = [
            booking(
                destination_airport=row["iata"],
                departure_date=day,
                arrival_date=f"{day} 20:00",
            )
            for row in destinations
            for day in days
        ]
        competitor_fields = {"operating_airline": "AF", "arrival_date": None}
        bookings += [booking(departure_date=day, **competitor_fields) for day in days]
        tables = make_df(spark, "bookings", bookings), make_df(
            spark, "airports", AIRPORTS + destinations
        )
        minutes = predict_durations(*tables, TRAINING_CUTOFF).first().predicted_minutes
        return minutes, route_demand.new_route_demand(*tables).first().yearly_passengers

    before, after = map(compute_estimates, sizes)
    assert before == pytest.approx(after, rel=0.1) and before[0] > 1200
    assert [before[1], after[1]] == pytest.approx([9 * 12] * 2, rel=0.01)


@pytest.mark.parametrize("days", [2, 3])
def test_gravity_model_learns_distance_decay_from_two_sparse_routes(spark, days):
    longitudes = {"AAA": 8, "BBB": 100, "CCC": 9, "DDD": 101}
    destinations = [
        airport(10 + lon, code, "Peru", "UTC", 52, lon)
        for code, lon in longitudes.items()
    ]
    route_traffic = [
        ("KL", "AAA", 90),
        ("KL", "BBB", 10),
        ("AF", "CCC", 1),
        ("AF", "DDD", 1),
    ]
    bookings = [
        booking(
            uci=str(i),
            operating_airline=airline,
            destination_airport=code,
            departure_date=day,
        )
        for airline, code, passenger_count in route_traffic
        for i in range(passenger_count)
        for day in [f"2019-05-2{i % days}"]
    ]
    tables = make_df(spark, "bookings", bookings), make_df(
        spark, "airports", AIRPORTS + destinations
    )
    demand_df = route_demand.new_route_demand(*tables)
    yearly_demand = dict(
        to_tuples(demand_df.select("destination_airport", "yearly_passengers"))
    )
    assert yearly_demand["CCC"] > 1.5 * yearly_demand["DDD"]


def test_recommendations_scale_to_thousands_of_countries(spark):
    airports = [airport(n, f"{n:03X}", f"Country {n:04}", None) for n in range(2500)]
    visits = [*((f"P{n // 2}", n) for n in range(2500)), ("new", 2498)]
    bookings = [booking(uci=uci, destination_airport=f"{n:03X}") for uci, n in visits]
    tables = make_df(spark, "bookings", bookings), make_df(spark, "airports", airports)
    actual = sorted(to_tuples(recommend_countries(*tables, TRAINING_CUTOFF)))
    assert len(actual) == 3 * 1251
    assert [row[2] for row in actual[-3:]] == [
        "Country 2499",
        "Country 0000",
        "Country 0001",
    ]


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (learning.forecast_country_demand, 182),
        (learning.predict_cancellations, 2),
        (learning.estimate_missing_arrivals, 1),
        (learning.traveller_segments, 2),
        (learning.recommend_destinations, 2),
        (learning.estimate_new_route_demand, 28),
    ],
)
def test_models_handle_insufficient_training_data(spark, tmp_path, query, rows):
    holdout_fields = {"departure_date": "2019-12-01", "arrival_date": None, "age": None}
    bookings = [
        booking(),
        booking(),
        booking(uci="", destination_airport="LIM"),
        booking(departure_date=None, origin_airport=None),
        booking(destination_airport="ZZZ", passenger_type=None, **holdout_fields),
        booking(destination_airport="NOZ", operating_airline="AF", **holdout_fields),
    ]
    actual = to_tuples(
        query(spark, write_dataset(tmp_path, bookings=bookings, airports=AIRPORTS))
    )
    assert len(actual) == rows and all(math.isfinite(row[-1]) for row in actual)
    assert query(spark, write_dataset(tmp_path, airports=AIRPORTS)).isEmpty()
