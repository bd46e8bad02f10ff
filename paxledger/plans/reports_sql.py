"""DuckDB SQL equivalents of ``plans.reports``."""

from paxledger.plans.common_sql import (
    LEG_KEY,
    UNDATED_LEG_KEY,
    WITH_TABLES,
    great_circle_km,
    micros_between,
    ordered_report,
    reported,
    season,
    utc_day,
)
from paxledger.plans.travel_sql import RESOLVE_UNDATED_CANCELLATIONS

TOP_DESTINATIONS_REPORT = WITH_TABLES + ordered_report(
    "reported", "2018-03-01", "2020-02-29"
)

LATEST_STATUS_REPORT = WITH_TABLES + ordered_report(
    reported("held_legs", "places"), "2018-03-01", "2020-02-29"
)

SETTLED_DESTINATION_REPORT = f"""{WITH_TABLES},
dated AS (
    SELECT * REPLACE (upper(booking_status) AS booking_status) FROM bookings
    UNION ALL BY NAME
    SELECT {LEG_KEY}, cancelled_at AS event_time, 'CANCELLED' AS booking_status
    FROM ({RESOLVE_UNDATED_CANCELLATIONS})
),
settled AS (
    SELECT * FROM dated JOIN departure_chains USING ({LEG_KEY})
    QUALIFY row_number() OVER (
        PARTITION BY {UNDATED_LEG_KEY}, chain_no
        ORDER BY event_time DESC, booking_status, departure_date DESC, arrival_date NULLS LAST
    ) = 1
)
{ordered_report(reported("settled", "places"), "2018-03-01", "2020-02-29")}"""

EXPORT_REPORT_CSV = f"""{WITH_TABLES}
{ordered_report("reported", "2019-04-01", "2019-04-30", "line_no")} LIMIT 1000"""

REPORT_FOR_REQUESTS = f"""{WITH_TABLES}
SELECT request_id, season, weekday, destination_country, count(*) AS passengers_per_country
FROM report_requests JOIN reported ON {utc_day("arrival_date")}
    BETWEEN try_strptime(start_date, '%Y%m%d') AND try_strptime(end_date, '%Y%m%d')
WHERE regexp_full_match(start_date, '[0-9]{{8}}') AND regexp_full_match(end_date, '[0-9]{{8}}')
    AND start_date NOT LIKE '0000%'
GROUP BY ALL"""

DAILY_COUNTRY_ARRIVALS = f"""{WITH_TABLES}
SELECT local_arrival_date, destination_country, season, weekday, count(*) AS passengers,
    row_number() OVER (ORDER BY local_arrival_date DESC, count(*) DESC, destination_country)::INT
        AS row_no
FROM reported GROUP BY local_arrival_date, destination_country, season, weekday"""

TOP_COUNTRY_PER_DAY = f"""{WITH_TABLES}
SELECT local_arrival_date, destination_country, count(*) AS passengers,
    (sum(count(*)) OVER one_day)::BIGINT AS day_passengers, passengers / day_passengers AS share
FROM reported GROUP BY local_arrival_date, destination_country
WINDOW one_day AS (PARTITION BY local_arrival_date)
QUALIFY count(*) = max(count(*)) OVER one_day"""

_WEEKDAY_PIVOT_COLUMNS = ", ".join(
    f"count(*) FILTER (lower(weekday) = '{day}') AS {day}"
    for day in (
        "monday",
        "tuesday",
        "wednesday",
        "thursday",
        "friday",
        "saturday",
        "sunday",
    )
)

LEADING_COUNTRIES_BY_WEEKDAY = f"""{WITH_TABLES}
SELECT season, destination_country,
    rank() OVER (PARTITION BY season ORDER BY count(*) DESC)::INT AS country_rank,
    count(*) AS passengers, count(*) / sum(count(*)) OVER (PARTITION BY season) AS share,
    {_WEEKDAY_PIVOT_COLUMNS}
FROM reported GROUP BY season, destination_country QUALIFY country_rank <= 10"""

REPORT_SUBTOTALS = f"""{WITH_TABLES}
SELECT season, weekday, destination_country,
    grouping(season, weekday, destination_country)::INT AS rolled_up,
    count(*) AS passengers, count(DISTINCT uci) AS travellers
FROM reported GROUP BY CUBE (season, weekday, destination_country) HAVING count(*) > 0"""

COUNTRY_PASSENGER_MIX = f"""{WITH_TABLES}
SELECT destination_country, count(*) AS passengers,
    count(*) FILTER (upper(passenger_type) = 'ADT') AS adults,
    count(*) FILTER (upper(passenger_type) = 'CHD') AS children,
    passengers - adults - children AS other_types,
    count(known) AS known_ages, avg(known) AS average_age, median(known) AS median_age
FROM (SELECT *, CASE WHEN age BETWEEN 0 AND 150 THEN age END AS known FROM reported)
GROUP BY destination_country"""

COUNTRY_DEMAND_TREND = f"""{WITH_TABLES},
daily AS (
    SELECT destination_country, local_arrival_date AS arrived, count(*) AS n
    FROM reported GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(DATE '2018-01-01', DATE '2020-03-31', INTERVAL 1 DAY))::DATE
        AS local_arrival_date
)
SELECT destination_country, local_arrival_date, sum(if(ago = 0, n, 0))::BIGINT AS passengers,
    sum(if(ago BETWEEN 0 AND 6, n, 0))::BIGINT AS last_7_days,
    sum(if(ago BETWEEN 0 AND 27, n, 0))::BIGINT AS last_28_days,
    sum(if(ago BETWEEN 364 AND 391, n, 0))::BIGINT AS year_before_28_days,
    last_28_days / nullif(year_before_28_days, 0) - 1 AS growth
FROM (SELECT *, local_arrival_date - arrived AS ago FROM daily, calendar)
GROUP BY destination_country, local_arrival_date"""

BOOKINGS_AS_OF_MONTH = f"""{WITH_TABLES},
snapshots AS (
    SELECT unnest(generate_series(DATE '2018-01-01', DATE '2020-03-01', INTERVAL 1 MONTH))::DATE
        AS snapshot_date
),
books AS (
    SELECT * FROM bookings JOIN snapshots ON {utc_day("event_time")} < snapshot_date
    WHERE operating_airline = 'KL' AND {utc_day("departure_date")} >= snapshot_date
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, {LEG_KEY} ORDER BY event_time DESC, booking_status) = 1
)
SELECT snapshot_date, d.country AS destination_country, count(*) AS passengers
FROM books JOIN places o ON o.iata = origin_airport JOIN places d ON d.iata = destination_airport
WHERE booking_status = 'CONFIRMED' AND o.country = 'Netherlands' GROUP BY ALL"""

BOOKING_CURVE = f"""{WITH_TABLES},
leads AS (
    SELECT destination_airport,
        max({micros_between("event_time", "departure_date")}) FILTER (booking_status = 'CONFIRMED') AS lead
    FROM bookings WHERE departure_date IS NOT NULL GROUP BY {LEG_KEY}
    HAVING first(booking_status ORDER BY event_time DESC, booking_status) = 'CONFIRMED'
)
SELECT country AS destination_country, days_before,
    count(*) FILTER (lead >= days_before * 86400000000) AS booked, count(*) AS final_passengers,
    booked / final_passengers AS share
FROM leads JOIN places ON iata = destination_airport,
    (SELECT unnest([0, 1, 3, 7, 14, 30, 60, 90, 180]) AS days_before)
GROUP BY country, days_before"""

DEPARTURE_DAY_MARKETS = f"""{WITH_TABLES}
SELECT *, passengers / sum(passengers) OVER (
    PARTITION BY origin_country, destination_country, season, weekday) AS market_share
FROM (
    SELECT operating_airline, o.country AS origin_country, d.country AS destination_country,
        {season("timezone(o.zone, departure_date)")} AS season,
        dayname(timezone(o.zone, departure_date)) AS weekday, count(*) AS passengers
    FROM held_legs
    JOIN places o ON o.iata = origin_airport JOIN places d ON d.iata = destination_airport
    WHERE departure_date IS NOT NULL AND o.zone IS NOT NULL GROUP BY ALL
)"""

ROUTE_TRAFFIC = f"""{WITH_TABLES}
SELECT r.*, {great_circle_km("o", "d")} AS distance_km, passengers * distance_km AS passenger_km,
    passengers / sum(passengers) OVER (PARTITION BY origin_airport, destination_airport)
        AS route_share
FROM (
    SELECT operating_airline, origin_airport, destination_airport, count(*) AS passengers,
        count(DISTINCT departure_date) AS flights
    FROM held_legs WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
    GROUP BY ALL
) r
LEFT JOIN places o ON o.iata = origin_airport LEFT JOIN places d ON d.iata = destination_airport"""
