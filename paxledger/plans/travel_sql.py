"""DuckDB SQL equivalents of the queries in ``plans.travel``."""

from paxledger.plans.common_sql import (
    LEG_KEY,
    STATUSES,
    UNDATED_LEG_KEY,
    WITH_TABLES,
    micros_between,
    season,
    utc_day,
)

_WITH_JOURNEYS = f"""{WITH_TABLES},
trip_legs AS (
    SELECT *, row_number() OVER trip AS leg_no, lag(operating_airline) OVER trip AS inbound_airline,
        {micros_between("lag(arrival_date) OVER trip", "departure_date")} / 60e6 AS layover,
        coalesce(origin_airport = lag(destination_airport) OVER trip
            AND destination_airport <> lag(origin_airport) OVER trip
            AND layover BETWEEN 0 AND 1440, false) AS connects
    FROM held_legs
    WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
        AND departure_date IS NOT NULL AND arrival_date IS NOT NULL
    WINDOW trip AS (PARTITION BY uci ORDER BY
        departure_date, arrival_date, origin_airport, destination_airport, operating_airline)
),
journeys AS (
    SELECT uci, journey_no, first(l.origin_airport ORDER BY leg_no) AS origin_airport,
        last(l.destination_airport ORDER BY leg_no) AS destination_airport,
        first(departure_date ORDER BY leg_no) AS departure_date,
        last(arrival_date ORDER BY leg_no) AS arrival_date, count(*)::INT AS legs,
        first(l.origin_airport ORDER BY leg_no) || '-'
            || string_agg(l.destination_airport, '-' ORDER BY leg_no) AS itinerary
    FROM (
        SELECT *, count(*) FILTER (NOT connects) OVER (PARTITION BY uci ORDER BY leg_no)::INT
            AS journey_no
        FROM trip_legs
    ) l GROUP BY uci, journey_no
)"""

_WITH_CURRENT_RECORDS = f"""{WITH_TABLES},
current_events AS (
    SELECT *, coalesce(len(list_distinct([p.uci FOR p IN passengers])), 0) AS party_size
    FROM booking_events
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY
        envelope_number DESC NULLS LAST, event_time DESC NULLS LAST, event_id DESC) = 1
),
current_products AS (
    SELECT * EXCLUDE (products), unnest(products, recursive := true),
        generate_subscripts(products, 1)::INT AS product_no
    FROM current_events
)"""

PASSENGER_JOURNEYS = f"{_WITH_JOURNEYS} SELECT * FROM journeys"

NEW_ROUTE_CANDIDATES = f"""{_WITH_JOURNEYS},
direct AS (
    SELECT origin_airport, destination_airport, count(*) AS flown,
        bool_or(operating_airline = 'KL') AS is_own
    FROM trip_legs GROUP BY ALL
)
SELECT origin_airport, destination_airport, d.country AS destination_country, count(*) AS journeys,
    count(DISTINCT uci) AS travellers, avg(legs) AS average_legs,
    coalesce(any_value(flown), 0) AS rival_direct_passengers,
    rank() OVER (ORDER BY count(*) DESC)::INT AS demand_rank
FROM journeys LEFT JOIN direct USING (origin_airport, destination_airport)
JOIN places o ON o.iata = origin_airport JOIN places d ON d.iata = destination_airport
WHERE legs > 1 AND o.country = 'Netherlands' AND o.iata <> d.iata AND is_own IS NOT TRUE
GROUP BY origin_airport, destination_airport, d.country"""

HUB_CONNECTIONS = f"""{_WITH_JOURNEYS}
SELECT origin_airport AS transfer_airport, inbound_airline, operating_airline AS outbound_airline,
    count(*) AS connections, count(*) FILTER (layover < 60) AS tight_connections,
    avg(layover) AS average_layover, median(layover) AS median_layover
FROM trip_legs WHERE connects GROUP BY ALL"""

LENGTH_OF_STAY = f"""{_WITH_JOURNEYS}
SELECT country AS destination_country, {season("arrived")} AS season, count(*) AS stays,
    avg(nights) AS average_nights, median(nights) AS median_nights
FROM (
    SELECT country, timezone(zone, a.arrival_date)::DATE AS arrived,
        timezone(zone, b.departure_date)::DATE - arrived AS nights
    FROM journeys a
    JOIN journeys b ON b.uci = a.uci AND b.journey_no = a.journey_no + 1
    JOIN places ON iata = a.destination_airport
    WHERE b.origin_airport = a.destination_airport AND b.destination_airport = a.origin_airport
        AND {micros_between("a.arrival_date", "b.departure_date")} BETWEEN 1 AND 60 * 86400000000
        AND zone IS NOT NULL
) GROUP BY ALL"""

OVERLAPPING_PASSENGER_LEGS = f"""{WITH_TABLES},
flown AS (SELECT {LEG_KEY}, arrival_date FROM held_legs WHERE arrival_date > departure_date)
SELECT a.*, count(*) - 1 AS overlapping_legs
FROM flown a JOIN flown b
    ON b.uci = a.uci AND b.departure_date <= a.departure_date AND b.arrival_date > a.departure_date
GROUP BY ALL HAVING count(*) > 1"""

CANCELLATION_RATES = f"""{WITH_TABLES},
legs AS (
    SELECT {LEG_KEY}, max(event_time) AS last_event,
        first(status ORDER BY event_time DESC, status) = 'CANCELLED' AS cancelled
    FROM (SELECT *, upper(booking_status) AS status FROM bookings)
    WHERE departure_date IS NOT NULL GROUP BY ALL HAVING bool_or(status = 'CONFIRMED')
)
SELECT operating_airline, country AS destination_country,
    date_trunc('month', {utc_day("departure_date")})::DATE AS departure_month,
    count(*) AS confirmed_legs, count(*) FILTER (cancelled) AS cancelled_legs,
    count(*) FILTER (cancelled AND last_event > departure_date - INTERVAL 168 HOUR)
        AS late_cancellations,
    count(*) FILTER (cancelled) / count(*) AS cancellation_rate
FROM legs LEFT JOIN places ON iata = destination_airport GROUP BY ALL"""

STATUS_TRANSITIONS = f"""{WITH_TABLES}
SELECT operating_airline, status AS from_status, next_status AS to_status, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY operating_airline, status) AS share,
    avg({micros_between("valid_from", "valid_to")} / 3600e6) AS average_hours
FROM status_periods GROUP BY operating_airline, status, next_status"""

RESOLVE_UNDATED_CANCELLATIONS = """
SELECT c.*, max(b.event_time) AS confirmed_at,
    first(b.departure_date ORDER BY b.event_time DESC, b.departure_date) AS departure_date
FROM (
    SELECT DISTINCT uci, operating_airline, origin_airport, destination_airport,
        event_time AS cancelled_at
    FROM bookings WHERE upper(booking_status) = 'CANCELLED' AND departure_date IS NULL
) c
LEFT JOIN (
    SELECT * FROM bookings WHERE upper(booking_status) = 'CONFIRMED' AND departure_date IS NOT NULL
) b ON b.uci = c.uci AND b.operating_airline = c.operating_airline
    AND b.origin_airport = c.origin_airport AND b.destination_airport = c.destination_airport
    AND b.event_time <= c.cancelled_at
GROUP BY ALL"""

LINK_RESCHEDULED_LEGS = f"""{WITH_TABLES}
SELECT {UNDATED_LEG_KEY}, min(departure_date) AS earliest_departure,
    count(DISTINCT departure_date) AS departures,
    first(departure_date ORDER BY event_time, departure_date) AS original_departure,
    first(departure_date ORDER BY event_time DESC, booking_status, departure_date DESC)
        AS current_departure,
    first(booking_status ORDER BY event_time DESC, booking_status) AS current_status
FROM bookings JOIN departure_chains USING ({LEG_KEY})
GROUP BY {UNDATED_LEG_KEY}, chain_no HAVING departures > 1"""

FLATTEN_CURRENT_RECORDS = f"""{_WITH_CURRENT_RECORDS}
SELECT record_id, passenger_no, product_no, event_id, event_time, uci, age, passenger_type,
    booking_status, operating_airline,
    CASE WHEN length(origin_airport) = 3 THEN origin_airport END AS origin_airport,
    CASE WHEN length(destination_airport) = 3 THEN destination_airport END AS destination_airport,
    departure_date, arrival_date, flight_number
FROM (
    SELECT *, unnest(passengers, recursive := true),
        generate_subscripts(passengers, 1)::INT AS passenger_no
    FROM current_products
)
WHERE uci IS NOT NULL AND length(operating_airline) = 2 AND lower(booking_status) IN {STATUSES}"""

RECORD_VERSION_CHANGES = """
WITH versions AS (
    SELECT *, lag(event_id) OVER history AS earlier_id, lead(event_id) OVER history AS later_id
    FROM (SELECT DISTINCT ON (event_id) * FROM booking_events)
    WINDOW history AS (PARTITION BY record_id
        ORDER BY envelope_number NULLS FIRST, event_time NULLS FIRST, event_id)
),
segments AS (
    SELECT event_id, earlier_id, later_id, record_id, p.segment_no, p.booking_status,
        unnest(p.flight)
    FROM (
        SELECT * FROM (
            SELECT *, unnest(products) AS p, generate_subscripts(products, 1) AS place FROM versions
        )
        WHERE p.flight IS NOT NULL AND p.segment_no IS NOT NULL
        QUALIFY place = min(place) OVER (PARTITION BY event_id, p.segment_no)
    )
)
SELECT coalesce(n.event_id, o.later_id) AS event_id,
    coalesce(n.segment_no, o.segment_no) AS segment_no,
    coalesce(n.record_id, o.record_id) AS record_id,
    CASE WHEN o.event_id IS NULL THEN 'added'
        WHEN n.event_id IS NULL THEN 'removed'
        WHEN lower(o.booking_status) IS DISTINCT FROM lower(n.booking_status) THEN 'status'
        WHEN o.origin_airport IS DISTINCT FROM n.origin_airport
            OR o.destination_airport IS DISTINCT FROM n.destination_airport THEN 'rerouted'
        WHEN o.departure_date IS DISTINCT FROM n.departure_date
            OR o.arrival_date IS DISTINCT FROM n.arrival_date THEN 'retimed' END AS change_type,
    o.booking_status AS old_status, n.booking_status AS new_status,
    o.departure_date AS old_departure, n.departure_date AS new_departure
FROM (SELECT * FROM segments WHERE later_id IS NOT NULL) o
FULL JOIN (SELECT * FROM segments WHERE earlier_id IS NOT NULL) n
    ON n.event_id = o.later_id AND n.segment_no = o.segment_no
WHERE change_type IS NOT NULL"""

TRAVEL_PARTY_MIX = f"""{_WITH_CURRENT_RECORDS}
SELECT country AS destination_country, party_type, count(*) AS parties,
    sum(party_size)::BIGINT AS passengers,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM (
    SELECT DISTINCT record_id, country, party_size,
        CASE WHEN party_size = 1 THEN 'solo' WHEN party_size >= 10 THEN 'group'
            WHEN len([p FOR p IN passengers
                IF p.uci IS NOT NULL AND upper(p.passenger_type) IN ('CHD', 'INF')]) > 0
            THEN 'family' ELSE 'adults' END AS party_type
    FROM current_products JOIN places ON iata = destination_airport
    WHERE booking_status = 'CONFIRMED' AND party_size > 0
) GROUP BY country, party_type"""

_FLIGHT_KEY = "operating_airline, flight_number, origin_airport, destination_airport, departure_date"

FLIGHT_LOADS = f"""{_WITH_CURRENT_RECORDS}
SELECT {_FLIGHT_KEY}, sum(party_size)::BIGINT AS seats, count(*) AS parties,
    sum(if(transport_class = 'Y', party_size, 0))::BIGINT AS economy_seats,
    sum(if(transport_class = 'W', party_size, 0))::BIGINT AS premium_seats,
    sum(if(transport_class = 'C', party_size, 0))::BIGINT AS business_seats,
    sum(if(marketing_airline <> operating_airline, party_size, 0))::BIGINT AS codeshare_seats
FROM (
    SELECT * FROM current_products
    WHERE booking_status = 'CONFIRMED' AND party_size > 0 AND departure_date IS NOT NULL
        AND operating_airline || flight_number || origin_airport || destination_airport IS NOT NULL
    QUALIFY product_no = min(product_no) OVER (PARTITION BY record_id, {_FLIGHT_KEY})
) GROUP BY ALL"""

TRAVEL_COMPANION_GROUPS = """
WITH RECURSIVE members AS (
    SELECT DISTINCT * FROM (SELECT record_id, unnest(passengers).uci AS uci FROM booking_events)
    WHERE uci IS NOT NULL
),
links AS (SELECT DISTINCT a.uci, b.uci AS other FROM members a JOIN members b USING (record_id)),
reach AS (
    SELECT uci, uci AS origin FROM members
    UNION SELECT other, origin FROM reach JOIN links USING (uci) WHERE origin < other
)
SELECT uci, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, record_count
FROM (SELECT uci, min(origin) AS group_id FROM reach GROUP BY uci)
JOIN (SELECT uci, count(*) AS record_count FROM members GROUP BY uci) USING (uci)"""
