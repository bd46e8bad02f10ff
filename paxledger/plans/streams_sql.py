"""DuckDB SQL equivalents of ``plans.streams``, computed as batch queries."""

from paxledger.plans.common_sql import (
    BOOKING_COLUMNS,
    LEG_KEY,
    WITH_BOOKING_FEED,
    WITH_TABLES,
    micros_between,
    reported,
    utc_day,
)

STREAM_BOOKING_INGEST = f"""{WITH_BOOKING_FEED}
SELECT * FROM loaded_bookings
UNION ALL BY NAME SELECT line_id, error FROM checked_lines WHERE error IS NOT NULL"""

STREAM_DESTINATION_REPORT = f"""{WITH_BOOKING_FEED}
SELECT season, weekday, destination_country, count(*) AS passengers_per_country
FROM {reported("loaded_bookings", "airports")} GROUP BY ALL"""

STREAM_TOP_COUNTRY_OF_DAY = f"""{WITH_TABLES}
SELECT local_arrival_date, countries[1] AS top_country, counts[1] AS top_passengers,
    countries[2] AS runner_up, counts[2] AS runner_up_passengers
FROM (
    SELECT local_arrival_date, list(n ORDER BY n DESC) AS counts,
        list(destination_country ORDER BY n DESC, destination_country) AS countries
    FROM (SELECT local_arrival_date, destination_country, count(*) AS n FROM reported GROUP BY ALL)
    GROUP BY ALL
)"""

STREAM_LATEST_STATUS_ARRIVALS = f"""{WITH_TABLES}
SELECT local_arrival_date, destination_country, count(*) AS passengers
FROM {reported("held_legs", "places")} GROUP BY ALL"""

STREAM_REJECT_MONITOR = f"""{WITH_BOOKING_FEED}
SELECT {utc_day("received_at")} AS received_day, coalesce(error, 'accepted') AS outcome,
    count(*) AS line_count, count(*) / sum(count(*)) OVER (PARTITION BY received_day) AS share,
    min(line_id) AS first_line_id
FROM checked_lines GROUP BY received_day, outcome"""

STREAM_BOOKING_ACTIVITY = """
SELECT timezone('UTC', time_bucket(INTERVAL 6 HOUR, timezone('UTC', event_time)) - to_hours(back))
        AS window_start,
    operating_airline, count(*) AS booking_rows,
    count(*) FILTER (upper(booking_status) = 'CONFIRMED') AS confirmed_rows,
    count(*) FILTER (upper(booking_status) = 'CANCELLED') AS cancelled_rows
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM bookings) GROUP BY ALL"""

STREAM_QUICK_CANCELLATIONS = f"""
SELECT DISTINCT {LEG_KEY}, a.event_time AS confirmed_at, b.event_time AS cancelled_at
FROM bookings a JOIN bookings b USING ({LEG_KEY})
WHERE upper(a.booking_status) = 'CONFIRMED' AND upper(b.booking_status) = 'CANCELLED'
    AND {micros_between("a.event_time", "b.event_time")} BETWEEN 1 AND 86400000000"""

STREAM_RECORD_EDIT_SESSIONS = """
WITH gaps AS (
    SELECT *, event_time <= INTERVAL 30 MINUTE
        + lag(event_time) OVER (PARTITION BY record_id ORDER BY event_time) AS joins
    FROM (SELECT DISTINCT event_id, record_id, envelope_number, event_time FROM booking_events)
    WHERE event_time IS NOT NULL
)
SELECT record_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS event_count,
    last(event_id ORDER BY event_time, envelope_number NULLS FIRST, event_id) AS last_event_id
FROM (
    SELECT *, count(*) FILTER (joins IS NOT TRUE) OVER (PARTITION BY record_id ORDER BY event_time)
        AS session_no
    FROM gaps
) GROUP BY record_id, session_no"""

STREAM_DISTINCT_EVENTS = """
SELECT DISTINCT event_id, record_id, envelope_number, event_time,
    coalesce(len(passengers), 0)::INT AS passenger_entries,
    coalesce(len(products), 0)::INT AS product_entries
FROM booking_events"""

_IN_BACKFILL_RANGE = (
    f"{utc_day('arrival_date')} BETWEEN DATE '2019-04-10' AND DATE '2019-05-20'"
)

STREAM_INTO_WAREHOUSE = f"""{WITH_BOOKING_FEED},
accepted AS (
    SELECT * FROM bookings
    WHERE length(operating_airline) <= 2 AND (length(origin_airport) > 3) IS NOT TRUE
        AND (length(destination_airport) > 3) IS NOT TRUE
), final AS (
    SELECT * FROM accepted WHERE ({_IN_BACKFILL_RANGE}) IS NOT TRUE
    UNION ALL SELECT {BOOKING_COLUMNS} FROM loaded_bookings
)
SELECT {utc_day("arrival_date")} AS arrival_day,
    count(*) FILTER (phase = 1) AS rows_after_load,
    count(*) FILTER (phase <= 2) AS rows_after_stream,
    count(*) FILTER (phase = 3) AS rows_after_backfill,
    count(*) FILTER (phase = 4) AS report_passengers
FROM (
    SELECT arrival_date, 1 AS phase FROM accepted
    UNION ALL SELECT arrival_date, 2 FROM loaded_bookings
    UNION ALL SELECT arrival_date, 3 FROM final
    UNION ALL SELECT arrival_date, 4 FROM {reported("final", "airports")}
) GROUP BY ALL"""
