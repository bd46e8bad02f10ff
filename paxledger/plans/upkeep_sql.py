"""DuckDB SQL equivalents of the queries in ``plans.upkeep``."""

from paxledger.plans.common_sql import (
    AIRPORT_COLUMNS,
    BOOKING_COLUMNS,
    LEG_KEY,
    WITH_AIRPORT_FEED,
    WITH_BOOKING_FEED,
    WITH_TABLES,
    reported,
    season,
    utc_day,
)
from paxledger.schemas import AIRPORTS

MERGE_BOOKING_UPDATES = f"""
SELECT * FROM (SELECT *, 0 AS batch_no FROM bookings UNION ALL SELECT * FROM booking_updates)
QUALIFY row_number() OVER (
    PARTITION BY {LEG_KEY}
    ORDER BY event_time DESC, booking_status, arrival_date NULLS LAST, age NULLS LAST,
        passenger_type NULLS LAST, batch_no
) = 1"""

_CHANGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM d.{name} THEN '{name}' END"
    for name in AIRPORTS.names
)

UPSERT_AIRPORTS = f"""{WITH_AIRPORT_FEED},
stored AS (SELECT DISTINCT * FROM airports),
delivered AS (
    SELECT {AIRPORT_COLUMNS} FROM loaded_airports
    QUALIFY line_id = max(line_id) OVER (PARTITION BY airport_id)
)
SELECT d.*,
    CASE WHEN s.airport_id IS NULL THEN 'inserted'
        WHEN concat_ws(',', {_CHANGED_COLUMNS_SQL}) = '' THEN 'unchanged' ELSE 'updated' END AS change_type,
    CASE WHEN change_type = 'updated' THEN concat_ws(',', {_CHANGED_COLUMNS_SQL}) END AS changed_columns
FROM delivered d LEFT JOIN stored s ON s.airport_id = d.airport_id
UNION ALL
SELECT *, 'retained', NULL FROM stored ANTI JOIN delivered USING (airport_id)"""

REFRESH_DAILY_ARRIVALS = f"""{WITH_TABLES},
updated_legs AS ({MERGE_BOOKING_UPDATES})
SELECT local_arrival_date, destination_country,
    count(*) FILTER (batch_no IS NULL) AS passengers_before, count(batch_no) AS passengers_after
FROM ({reported("held_legs", "places")} UNION ALL BY NAME {reported("updated_legs", "places")})
GROUP BY ALL"""

_IN_BACKFILL_RANGE = f"{utc_day('arrival_date')} BETWEEN '2019-04-10' AND '2019-05-20'"

BACKFILL_ARRIVAL_RANGE = f"""{WITH_BOOKING_FEED}
SELECT {utc_day("arrival_date")} AS arrival_day, count(*) AS booking_rows,
    count(DISTINCT uci) AS travellers, max(event_time) AS last_event_time
FROM (
    SELECT * FROM bookings WHERE ({_IN_BACKFILL_RANGE}) IS NOT TRUE
    UNION ALL SELECT {BOOKING_COLUMNS} FROM loaded_bookings WHERE {_IN_BACKFILL_RANGE}
) GROUP BY ALL"""

CLUSTER_BOOKINGS_TABLE = f"""
SELECT date_trunc('month', {utc_day("arrival_date")})::DATE AS arrival_month, destination_airport,
    count(*) AS booking_rows, min(arrival_date) AS first_arrival, max(arrival_date) AS last_arrival
FROM bookings GROUP BY ALL"""

BOOKING_STATUS_HISTORY = f"""{WITH_TABLES}
SELECT {LEG_KEY}, period_no::INT AS period_no, status AS booking_status, valid_from, valid_to,
    observations
FROM status_periods"""

ENRICH_BOOKINGS = f"""{WITH_TABLES}
SELECT b.*, o.country AS origin_country, d.country AS destination_country,
    timezone(o.zone, departure_date) AS local_departure,
    timezone(d.zone, arrival_date) AS local_arrival,
    {season("local_arrival")} AS season, dayname(local_arrival) AS weekday
FROM bookings b
LEFT JOIN places o ON o.iata = origin_airport
LEFT JOIN places d ON d.iata = destination_airport"""

ERASE_PASSENGERS = f"""{WITH_BOOKING_FEED},
wishes AS (SELECT * FROM erasure_requests WHERE uci <> ''),
held AS MATERIALIZED (
    SELECT row_number() OVER () AS held_no, * FROM (
        SELECT 'bookings' AS table_name, NULL::BIGINT AS source_id, * FROM bookings
        UNION ALL BY NAME
        SELECT 'booking_events' AS table_name, event_id AS source_id, event_time, p.*
        FROM (SELECT *, unnest(passengers) AS p FROM booking_events)
    )
), decisions AS (
    SELECT held_no, min(erasure_id) AS lowest,
        bool_or(action IS DISTINCT FROM 'pseudonymise') AS removed
    FROM held JOIN wishes USING (uci) WHERE (event_time > requested_at) IS NOT TRUE GROUP BY ALL
), remaining AS (
    SELECT held.* REPLACE (coalesce('ERASED-' || lowest, uci) AS uci)
    FROM held LEFT JOIN decisions USING (held_no) WHERE removed IS NOT TRUE
)
SELECT table_name, source_id, {BOOKING_COLUMNS} FROM remaining
UNION ALL BY NAME
SELECT 'booking_events' AS table_name, event_id AS source_id, event_time
FROM booking_events ANTI JOIN remaining ON remaining.source_id = event_id
UNION ALL BY NAME
SELECT 'bookings_error' AS table_name, line_id AS source_id FROM checked_lines
WHERE error IS NOT NULL AND line_id NOT IN (
    SELECT line_id
    FROM (SELECT line_id, unnest(regexp_split_to_array(raw_line, '[''"]')) AS uci
          FROM booking_lines)
    JOIN wishes USING (uci)
)"""
