"""DuckDB SQL equivalents of ``plans.loading``."""

from paxledger.plans.common_sql import (
    AIRPORT_COLUMNS,
    BOOKING_COLUMNS,
    WITH_AIRPORT_FEED,
    WITH_BOOKING_FEED,
    WITH_BOTH_FEEDS,
    ordered_report,
    reported,
)

LOAD_BOOKINGS_TABLE = (
    f"{WITH_BOOKING_FEED} SELECT {BOOKING_COLUMNS} FROM loaded_bookings"
)

LOAD_AIRPORTS_TABLE = (
    f"{WITH_AIRPORT_FEED} SELECT {AIRPORT_COLUMNS} FROM loaded_airports"
)

LOAD_BOOKING_REJECTS = f"""{WITH_BOOKING_FEED}
SELECT line_id, raw_line, error FROM checked_lines WHERE error IS NOT NULL"""

LOAD_AIRPORT_REJECTS = f"""{WITH_AIRPORT_FEED}
SELECT line_id, raw_line, error FROM checked_airports WHERE error IS NOT NULL"""

EXPORT_BOOKING_FILES = f"""{WITH_BOOKING_FEED}
SELECT 'proper' AS folder, {BOOKING_COLUMNS} FROM loaded_bookings
UNION ALL BY NAME
SELECT 'incorrect' AS folder, raw_line, error FROM checked_lines WHERE error IS NOT NULL"""

EXPORT_AIRPORT_FILES = f"""{WITH_AIRPORT_FEED}
SELECT 'proper' AS folder, {AIRPORT_COLUMNS} FROM loaded_airports
UNION ALL BY NAME
SELECT 'incorrect' AS folder, raw_line, error FROM checked_airports WHERE error IS NOT NULL"""

STRICT_BOOKING_LOAD = f"""{WITH_BOOKING_FEED}
SELECT * REPLACE (
    CASE WHEN NOT age_nulled THEN age END AS age,
    CASE WHEN NOT type_nulled THEN passenger_type END AS passenger_type
)
FROM (
    SELECT {BOOKING_COLUMNS}, coalesce(age NOT BETWEEN 0 AND 150, false) AS age_nulled,
        coalesce(lower(passenger_type) NOT IN ('adt', 'chd'), false) AS type_nulled
    FROM loaded_bookings
)"""

REPLAY_DROPPED_BOOKINGS = f"""{WITH_BOOKING_FEED},
respelt AS (
    SELECT * REPLACE (CASE lower(booking_status)
        WHEN 'waitinglist' THEN 'WAITING_LIST'
        WHEN 'onrequest' THEN 'ON_REQUEST'
        WHEN 'seatavailable' THEN 'SEAT_AVAILABLE'
        ELSE CASE WHEN good_status THEN booking_status END END AS booking_status)
    FROM feed_products WHERE good_flight
)
SELECT line_id, {BOOKING_COLUMNS}, error IS NOT NULL AS was_rejected
FROM checked_lines JOIN feed_passengers p USING (line_id) JOIN respelt f USING (line_id)
WHERE event_time IS NOT NULL AND uci IS NOT NULL AND booking_status IS NOT NULL
    AND NOT (p.kept AND f.kept)"""

INCREMENTAL_BOOKING_LOAD = f"""{WITH_BOOKING_FEED}
SELECT file_name, count(*) AS line_count, count(error) AS rejected_lines,
    coalesce(sum(kept_passengers * kept_products) FILTER (error IS NULL), 0)::BIGINT
        AS booking_rows,
    min(event_time) FILTER (error IS NULL) AS first_event_time,
    max(event_time) FILTER (error IS NULL) AS last_event_time
FROM checked_lines GROUP BY file_name"""

RAW_FILES_TO_REPORT = WITH_BOTH_FEEDS + ordered_report(
    reported("loaded_bookings", "loaded_airports"), "2018-03-01", "2020-02-29"
)
