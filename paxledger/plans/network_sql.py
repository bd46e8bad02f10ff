"""DuckDB SQL equivalents of ``plans.network``, for the plans that can be expressed in SQL."""

from paxledger.plans.common_sql import (
    LEG_KEY,
    WITH_TABLES,
    great_circle_km,
    micros_between,
    utc_day,
)

_WITH_ROUTES = f"""{WITH_TABLES},
flown AS (
    SELECT origin_airport AS source, destination_airport AS target, *
    FROM bookings WHERE booking_status = 'CONFIRMED' AND origin_airport <> destination_airport
),
routes AS (
    SELECT source, target, bool_or(operating_airline = 'KL') AS is_own FROM flown GROUP BY ALL
),
home AS (SELECT * FROM places WHERE country = 'Netherlands')"""


def _min_label_cte(
    name: str, anchor_sql: str, edges: str, label: str, condition: str = "true"
) -> str:
    """Build a recursive CTE that keeps each node's minimum label, expanding only improved nodes."""
    return f"""{name} (node, label) USING KEY (node) AS (
        {anchor_sql}
        UNION ALL
        SELECT e.target, min({label})
        FROM {name} here
        JOIN {edges} e ON e.source = here.node AND {condition}
        LEFT JOIN recurring.{name} best ON best.node = e.target
        WHERE best.label IS NULL OR {label} < best.label GROUP BY e.target
    )"""


FEWEST_LEGS_FROM_HOME = f"""{_WITH_ROUTES},
{_min_label_cte("any_airline", "SELECT iata, 0 FROM home", "routes", "here.label + 1")},
{_min_label_cte("own_airline", "SELECT iata, 0 FROM home", "routes", "here.label + 1", "e.is_own")}
SELECT node AS airport_code, a.label AS fewest_legs, o.label AS fewest_kl_legs
FROM (SELECT DISTINCT unnest([source, target]) AS node FROM routes)
LEFT JOIN any_airline a USING (node) LEFT JOIN own_airline o USING (node)"""

SHORTEST_DISTANCE_FROM_HOME = f"""{_WITH_ROUTES},
measured AS (
    SELECT source, target, {great_circle_km("o", "d")} AS km
    FROM routes JOIN places o ON o.iata = source JOIN places d ON d.iata = target
),
bases AS (SELECT * FROM home WHERE iata IN (SELECT unnest([source, target]) FROM measured)),
{_min_label_cte("shortest", "SELECT iata, 0::DOUBLE FROM bases", "measured", "here.label + e.km")}
SELECT node AS airport_code, p.country, label AS network_km,
    min({great_circle_km("b", "p")}) AS direct_km, network_km / nullif(direct_km, 0) AS detour
FROM shortest JOIN places p ON p.iata = node, bases b
WHERE p.country <> 'Netherlands' GROUP BY node, p.country, label"""

_FIRST_FLIGHTS = """SELECT target, min(arrival_date) FROM flights JOIN home ON iata = source
    WHERE departure_date >= TIMESTAMPTZ '2019-04-01 00:00:00+00' GROUP BY target"""
_FEASIBLE_TRANSFER_CONDITION = "e.departure_date >= here.label + INTERVAL 45 MINUTE"

EARLIEST_ARRIVAL_FROM_HOME = f"""{_WITH_ROUTES},
flights AS (
    SELECT DISTINCT source, target, departure_date, arrival_date
    FROM flown WHERE arrival_date > departure_date
),
{_min_label_cte("earliest", _FIRST_FLIGHTS, "flights", "e.arrival_date", _FEASIBLE_TRANSFER_CONDITION)}
SELECT node AS airport_code, label AS earliest_arrival
FROM earliest WHERE node NOT IN (SELECT iata FROM home)"""

UNSERVED_AIRPORT_CATCHMENT = f"""{WITH_TABLES},
arrivals AS (
    SELECT destination_airport AS iata, count(*) AS n, bool_or(operating_airline = 'KL') AS served
    FROM bookings WHERE booking_status = 'CONFIRMED' GROUP BY ALL
),
known AS (SELECT * FROM places LEFT JOIN arrivals USING (iata))
SELECT u.iata, u.country, coalesce(u.n, 0) AS rival_passengers, s.iata AS nearest_served,
    {great_circle_km("u", "s")} AS distance_km
FROM known u LEFT JOIN (SELECT * FROM known WHERE served) s ON true
WHERE u.served IS NOT TRUE AND u.airport_type = 'airport'
QUALIFY row_number() OVER (PARTITION BY u.iata ORDER BY distance_km, s.iata) = 1"""

OFFERED_CONNECTIONS = f"""{_WITH_ROUTES},
timetable AS (
    SELECT DISTINCT source, target, departure_date, arrival_date
    FROM flown WHERE operating_airline = 'KL' AND arrival_date > departure_date
), trips AS (
    SELECT a.source AS origin_airport, a.target AS transfer_airport,
        b.target AS destination_airport, {utc_day("a.departure_date")} AS day,
        {micros_between("a.departure_date", "b.arrival_date")} / 60e6 AS minutes
    FROM timetable a JOIN timetable b ON b.source = a.target JOIN places p ON p.iata = a.target
    WHERE p.country = 'Netherlands' AND b.target <> a.source
        AND {micros_between("a.arrival_date", "b.departure_date")} BETWEEN 45 * 60e6 AND 360 * 60e6
)
SELECT origin_airport, transfer_airport, destination_airport, count(*) AS connections,
    count(DISTINCT day) AS days_offered, min(minutes) AS fastest_minutes,
    avg(minutes) AS average_minutes
FROM trips GROUP BY ALL"""

ROUTE_LAUNCH_RAMP_UP = f"""WITH weeks AS (
    SELECT origin_airport, destination_airport, min(opens_on) AS opened,
           unnest(range(1, 27))::INT AS week_no
    FROM route_launches WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
    GROUP BY origin_airport, destination_airport
),
held AS (
    SELECT origin_airport, destination_airport, {utc_day("departure_date")} AS day
    FROM launch_bookings
    QUALIFY row_number() OVER (PARTITION BY {LEG_KEY} ORDER BY event_time DESC, booking_status) = 1
        AND booking_status = 'CONFIRMED'
)
SELECT origin_airport, destination_airport, opened AS opens_on, week_no,
       count(*) FILTER (day - opened BETWEEN 7 * week_no - 7 AND 7 * week_no - 1) AS passengers,
       count(*) FILTER (day - opened BETWEEN 0 AND 7 * week_no - 1) AS passengers_so_far
FROM weeks LEFT JOIN held USING (origin_airport, destination_airport)
WHERE opened + (7 * week_no - 1) <= DATE '2020-02-29' GROUP BY ALL"""
