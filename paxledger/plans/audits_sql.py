"""DuckDB reference queries for ``plans.audits``."""

from paxledger.plans.common_sql import (
    WITH_AIRPORT_FEED,
    WITH_BOOKING_FEED,
    WITH_TABLES,
    great_circle_km,
    micros_between,
    reported,
    utc_day,
)
from paxledger.schemas import AIRPORTS

BOOKING_FIELD_ISSUES = f"""{WITH_BOOKING_FEED},
own_passengers AS (SELECT * FROM feed_passengers WHERE NOT stands_in),
faults (line_id, element_no, list_name, step, field_name, sent, effect) AS (
    SELECT line_id, element_no, 'passengers', 1, 'uci', raw_uci, 'dropped'
    FROM own_passengers WHERE uci IS NULL
    UNION ALL SELECT line_id, element_no, 'passengers', 2, 'age', raw_age,
        if(age IS NULL, 'nulled', 'kept')
    FROM own_passengers WHERE (age BETWEEN 0 AND 150) IS NOT TRUE
    UNION ALL SELECT line_id, element_no, 'passengers', 3, 'passengerType', raw_type,
        if(passenger_type IS NULL, 'nulled', 'kept')
    FROM own_passengers WHERE (lower(passenger_type) IN ('adt', 'chd')) IS NOT TRUE
    UNION ALL SELECT line_id, element_no, 'products', 1, 'flight', flight, 'dropped'
    FROM feed_products WHERE json_type(flight) IS DISTINCT FROM 'OBJECT'
    UNION ALL SELECT line_id, element_no, 'products', 2, 'bookingStatus', raw_status, 'dropped'
    FROM feed_products WHERE NOT good_status
    UNION ALL SELECT line_id, element_no, 'products', 3, 'operatingAirline', raw_airline, 'dropped'
    FROM feed_products WHERE operating_airline IS NULL
    UNION ALL SELECT line_id, element_no, 'products', 4, 'originAirport', raw_origin, 'nulled'
    FROM feed_products WHERE origin_airport IS NULL
    UNION ALL SELECT line_id, element_no, 'products', 5, 'destinationAirport', raw_destination,
        'nulled'
    FROM feed_products WHERE destination_airport IS NULL
    UNION ALL SELECT line_id, element_no, 'products', 6, 'departureDate', raw_departure,
        if(raw_departure IS NULL, 'nulled', 'dropped')
    FROM feed_products WHERE departure_date IS NULL
    UNION ALL SELECT line_id, element_no, 'products', 7, 'arrivalDate', raw_arrival,
        if(raw_arrival IS NULL, 'nulled', 'dropped')
    FROM feed_products WHERE arrival_date IS NULL
)
SELECT line_id, field_name, element_no::INT AS element_no,
    if(sent IS NULL, 'missing', 'invalid') AS problem, effect
FROM faults JOIN checked_lines USING (line_id) WHERE error IS NULL OR error LIKE 'Empty%'
QUALIFY step <= coalesce(
    min(step) FILTER (effect = 'dropped') OVER (PARTITION BY line_id, list_name, element_no),
    step)"""

_OPTIONAL_FIELDS = ("iata", "icao", "timezone_hours", "dst", "timezone_string")
_AIRPORT_ISSUES_UNION = " UNION ALL ".join(
    f"""SELECT line_id, '{name}' AS field_name, f[{position}] AS raw_value
    FROM checked_airports WHERE raw_line <> '' AND {name} IS NULL"""
    for position, name in enumerate(AIRPORTS.names, start=1)
    if name != "country"
)

AIRPORT_FIELD_ISSUES = rf"""{WITH_AIRPORT_FEED}
SELECT *, if(coalesce(raw_value, '') IN ('', '\N'), 'missing', 'invalid') AS problem,
    if(field_name IN {_OPTIONAL_FIELDS}, 'nulled', 'rejected') AS effect
FROM ({_AIRPORT_ISSUES_UNION})"""

BOOKING_SCHEMA_DRIFT = f"""{WITH_BOOKING_FEED},
walk (line_id, received_at, json_path, node) AS (
    SELECT line_id, received_at, NULL::VARCHAR, doc FROM documents WHERE doc IS NOT NULL
    UNION ALL
    SELECT line_id, received_at,
        if(is_object, concat_ws('.', json_path, names[place]), json_path || '[]'), child
    FROM (
        SELECT line_id, received_at, json_path, is_object, names, unnest(children) AS child,
            generate_subscripts(children, 1) AS place
        FROM (
            SELECT *, json_type(node) = 'OBJECT' AS is_object, json_keys(node) AS names,
                if(is_object, json_extract(node, '$.*'), json_extract(node, '$[*]')) AS children
            FROM walk
        )
    )
    WHERE NOT is_object OR NOT list_contains(names[place + 1:], names[place])
)
SELECT json_path,
    CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(node)) END AS json_type,
    count(*) AS occurrences, count(DISTINCT line_id) AS line_count,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM walk WHERE json_path IS NOT NULL GROUP BY ALL"""

FEED_DELIVERY_AUDIT = f"""{WITH_BOOKING_FEED}
SELECT {utc_day("received_at")} AS received_day, count(*) AS line_count,
    count(error) AS rejected_lines, count(error) / count(*) AS reject_rate,
    count(*) FILTER (line_id > first_line) AS repeated_lines,
    sum(if(accepted, kept_passengers * kept_products, 0))::BIGINT AS booking_rows,
    sum(if(accepted, len(passenger_list) - kept_passengers, 0))::BIGINT AS dropped_passengers,
    sum(if(accepted, len(product_list) - kept_products, 0))::BIGINT AS dropped_products,
    count(*) FILTER (accepted AND {micros_between("event_time", "received_at")} > 3600e6) AS late_lines
FROM (
    SELECT *, error IS NULL AS accepted, min(line_id) OVER (PARTITION BY raw_line) AS first_line
    FROM checked_lines
) GROUP BY ALL"""

IMPLAUSIBLE_FLIGHTS = f"""{WITH_TABLES}
SELECT operating_airline, origin_airport, destination_airport, departure_date, arrival_date,
    problem, distance_km, duration_minutes, count(*) AS booking_rows
FROM (
    SELECT b.*, {great_circle_km("o", "d")} AS distance_km,
        {micros_between("departure_date", "arrival_date")} / 60e6 AS duration_minutes,
        CASE WHEN origin_airport = destination_airport THEN 'same_airport'
            WHEN duration_minutes <= 0 THEN 'not_after_departure'
            WHEN duration_minutes > 1440 THEN 'too_long'
            WHEN distance_km / (duration_minutes / 60) > 1200 THEN 'too_fast' END AS problem
    FROM bookings b
    LEFT JOIN places o ON o.iata = origin_airport
    LEFT JOIN places d ON d.iata = destination_airport
)
WHERE problem IS NOT NULL AND duration_minutes IS NOT NULL
    AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY ALL"""

PASSENGER_PROFILE_CONFLICTS = f"""
SELECT uci, count(*) AS aged_rows,
    min(year({utc_day("event_time")}) - age)::INT AS first_birth_year,
    max(year({utc_day("event_time")}) - age)::INT AS last_birth_year,
    count(*) FILTER (upper(passenger_type) = 'CHD' AND age >= 12
        OR upper(passenger_type) = 'ADT' AND age < 12) AS type_conflict_rows
FROM bookings WHERE age BETWEEN 0 AND 150
GROUP BY uci HAVING last_birth_year - first_birth_year > 1 OR type_conflict_rows > 0"""

AIRPORT_CODE_AUDIT = f"""{WITH_TABLES}
SELECT airport_code,
    (SELECT count(*) FROM bookings WHERE origin_airport = airport_code) AS origin_rows,
    (SELECT count(*) FROM bookings WHERE destination_airport = airport_code) AS destination_rows,
    count(airport_id) AS airport_rows, count(DISTINCT country) AS countries,
    CASE WHEN count(airport_id) = 0 THEN 'unknown'
        WHEN count(DISTINCT airport_id) > 1 THEN 'ambiguous'
        WHEN count(airport_id) > 1 THEN 'repeated'
        WHEN count(zone) = 0 THEN 'no_zone' ELSE 'ok' END AS finding
FROM (SELECT DISTINCT unnest([origin_airport, destination_airport]) AS airport_code FROM bookings)
LEFT JOIN airports ON iata = airport_code
LEFT JOIN zones ON zone = timezone_string
WHERE airport_code IS NOT NULL GROUP BY airport_code"""

MISSING_ZONE_SUGGESTIONS = f"""{WITH_TABLES},
traffic AS (
    SELECT destination_airport, count(*) AS confirmed_rows,
        count(*) FILTER (operating_airline = 'KL' AND country = 'Netherlands') AS lost_passengers
    FROM bookings LEFT JOIN places ON iata = origin_airport
    WHERE booking_status = 'CONFIRMED' AND arrival_date IS NOT NULL GROUP BY ALL
)
SELECT u.iata, u.country, confirmed_rows, lost_passengers, z.zone AS suggested_zone,
    z.iata AS taken_from, {great_circle_km("u", "z")} AS distance_km
FROM traffic JOIN places u ON u.iata = destination_airport AND u.zone IS NULL
LEFT JOIN (SELECT * FROM places WHERE zone IS NOT NULL) z ON true
QUALIFY row_number() OVER (PARTITION BY u.iata ORDER BY distance_km, z.iata) = 1"""

REPORT_EXCLUSION_FUNNEL = f"""{WITH_TABLES},
matched AS (
    SELECT *,
        (SELECT count(*) FROM airports WHERE iata = origin_airport) AS origins,
        (SELECT count(*) FROM airports WHERE iata = origin_airport AND country = 'Netherlands')
            AS home_origins,
        (SELECT count(*) FROM airports WHERE iata = destination_airport) AS destinations,
        (SELECT count(*) FROM airports JOIN zones ON zone = timezone_string
         WHERE iata = destination_airport) AS zoned_destinations
    FROM bookings
)
SELECT outcome, count(*) AS booking_rows,
    sum(if(outcome = 'counted', home_origins * zoned_destinations, 0))::BIGINT AS report_passengers
FROM (
    SELECT *, CASE WHEN operating_airline <> 'KL' THEN 'other_airline'
        WHEN upper(booking_status) <> 'CONFIRMED' THEN 'not_confirmed'
        WHEN booking_status <> 'CONFIRMED' THEN 'status_case'
        WHEN arrival_date IS NULL THEN 'no_arrival'
        WHEN {utc_day("arrival_date")} NOT BETWEEN '2018-03-01' AND '2020-02-29' THEN 'out_of_range'
        WHEN origins = 0 THEN 'unknown_origin'
        WHEN home_origins = 0 THEN 'foreign_origin'
        WHEN destinations = 0 THEN 'unknown_destination'
        WHEN zoned_destinations = 0 THEN 'no_zone' ELSE 'counted' END AS outcome
    FROM matched
) GROUP BY outcome"""

REPORT_OVERCOUNT = f"""{WITH_TABLES}
SELECT destination_country, count(*) FILTER (step = 0) AS reported,
    count(*) FILTER (step = 1) AS single_airport, count(*) FILTER (step = 2) AS distinct_rows,
    count(*) FILTER (step = 3) AS latest_only
FROM (
    SELECT destination_country, 0 AS step FROM reported
    UNION ALL SELECT destination_country, 1 FROM {reported("bookings", "places")}
    UNION ALL SELECT destination_country, 2
        FROM {reported("(SELECT DISTINCT * FROM bookings)", "places")}
    UNION ALL SELECT destination_country, 3 FROM {reported("held_legs", "places")}
) GROUP BY ALL"""

AIRPORT_REFRESH_IMPACT = f"""{WITH_AIRPORT_FEED}
SELECT season, weekday, destination_country, count(*) FILTER (NOT is_new) AS passengers_stored,
    count(*) FILTER (is_new) AS passengers_delivered,
    passengers_delivered - passengers_stored AS difference
FROM (
    SELECT *, false AS is_new FROM reported
    UNION ALL SELECT *, true FROM {reported("bookings", "loaded_airports")}
) GROUP BY season, weekday, destination_country"""
