"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The queries favour the simplest formulation, such as all-pairs comparison, so they validate the
Spark queries by an independent method. None depends on DuckDB's time zone setting.
"""

from __future__ import annotations

UNDATED_LEG_KEY = "uci, operating_airline, origin_airport, destination_airport"
LEG_KEY = f"{UNDATED_LEG_KEY}, departure_date"
BOOKING_COLUMNS = """event_time, uci, age, passenger_type, booking_status, operating_airline,
    origin_airport, destination_airport, departure_date, arrival_date"""
AIRPORT_COLUMNS = """airport_id, airport_name, city, country, iata, icao, latitude, longitude,
    altitude, timezone_hours, dst, timezone_string, airport_type, data_source"""
STATUSES = """('confirmed', 'cancelled', 'waiting_list', 'on_request', 'seat_available',
    'unaccepted')"""


def utc_day(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})::DATE"


def micros_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start}))"


def season(day: str) -> str:
    return f"""CASE WHEN month({day}) IN (12, 1, 2) THEN 'Winter'
        WHEN month({day}) IN (3, 4, 5) THEN 'Spring'
        WHEN month({day}) IN (6, 7, 8) THEN 'Summer'
        WHEN month({day}) IN (9, 10, 11) THEN 'Autumn' END"""


def great_circle_km(a: str, b: str) -> str:
    """Build SQL for the great-circle distance between the ``places`` aliases ``a`` and ``b``."""
    return f"""CASE WHEN {a}.iata IS NOT NULL AND {b}.iata IS NOT NULL THEN
        2 * 6371 * asin(least(1, sqrt(pow(sin(({b}.phi - {a}.phi) / 2), 2)
            + cos({a}.phi) * cos({b}.phi) * pow(sin(({b}.theta - {a}.theta) / 2), 2)))) END"""


def reported(bookings: str, airports: str) -> str:
    """Build a subquery over the given relations for the rows the destination report counts."""
    return f"""(
        SELECT b.*, d.country AS destination_country,
            timezone(d.zone, b.arrival_date)::DATE AS local_arrival_date,
            {season("local_arrival_date")} AS season, dayname(local_arrival_date) AS weekday
        FROM {bookings} b
        JOIN {airports} o ON o.iata = b.origin_airport
        JOIN (SELECT a.iata, a.country, z.zone FROM {airports} a
              JOIN zones z ON z.zone = a.timezone_string) d ON d.iata = b.destination_airport
        WHERE b.operating_airline = 'KL' AND b.booking_status = 'CONFIRMED'
            AND o.country = 'Netherlands' AND b.arrival_date IS NOT NULL
    )"""


def ordered_report(
    relation: str, start: str, end: str, row_number_col: str = "row_no"
) -> str:
    return f"""
    SELECT season, weekday, destination_country, count(*) AS passengers_per_country,
        row_number() OVER (ORDER BY season DESC, weekday, count(*) DESC, destination_country)::INT
            AS {row_number_col}
    FROM {relation} WHERE {utc_day("arrival_date")} BETWEEN '{start}' AND '{end}'
    GROUP BY season, weekday, destination_country
    ORDER BY {row_number_col}"""


def _json_member(value: str, key: str) -> str:
    """Build SQL to extract ``key`` from a JSON object, using the last value for duplicate keys."""
    position = f"list_position(list_reverse(json_keys({value})), '{key}')"
    return f"list_reverse(json_extract({value}, '$.*'))[{position}]"


def _json_string(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN {value} ->> '$' END"


def _parse_code(value: str, length: int) -> str:
    return (
        f"CASE WHEN length({_json_string(value)}) = {length} THEN {value} ->> '$' END"
    )


def _parse_timestamp(value: str) -> str:
    pattern = r"\d{4}-\d\d?-\d\d?T([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(\.\d{1,6})?Z"
    text = f"upper({value} ->> '$')"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'
        THEN timezone('UTC', try_cast(rtrim({text}, 'Z') AS TIMESTAMP)) END"""


def _parse_bounded_double(field: str, low: int, high: int) -> str:
    return rf"""CASE WHEN regexp_full_match({field}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND try_cast({field} AS DOUBLE) BETWEEN {low} AND {high}
        THEN try_cast({field} AS DECIMAL(38, 9)) END"""


_TABLE_CTES = f"""
zones AS (
    SELECT DISTINCT name AS zone FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%' AND (length(name) <> 3 OR name IN
        ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
),
places AS (
    SELECT *, radians(latitude::DOUBLE) AS phi, radians(longitude::DOUBLE) AS theta
    FROM airports LEFT JOIN zones ON zone = timezone_string WHERE iata IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iata ORDER BY airport_id) = 1
),
reported AS {reported("bookings", "airports")},
held_legs AS (
    SELECT * FROM bookings
    QUALIFY row_number() OVER (
        PARTITION BY {LEG_KEY} ORDER BY event_time DESC, booking_status, arrival_date NULLS LAST
    ) = 1 AND booking_status = 'CONFIRMED'
),
departure_chains AS (
    SELECT *, count(*) FILTER (joins IS NOT TRUE)
        OVER (PARTITION BY {UNDATED_LEG_KEY} ORDER BY departure_date) AS chain_no
    FROM (
        SELECT *, departure_date <= INTERVAL 24 HOUR
            + lag(departure_date) OVER (PARTITION BY {UNDATED_LEG_KEY} ORDER BY departure_date) AS joins
        FROM (SELECT DISTINCT {LEG_KEY} FROM bookings)
    )
),
status_observations AS (
    SELECT {LEG_KEY}, event_time, min(upper(booking_status)) AS status FROM bookings GROUP BY ALL
),
status_periods AS (
    SELECT *, lead(valid_from) OVER leg AS valid_to, lead(status) OVER leg AS next_status
    FROM (
        SELECT {LEG_KEY}, period_no, status, min(event_time) AS valid_from, count(*) AS observations
        FROM (
            SELECT *, sum(changed::INT) OVER (PARTITION BY {LEG_KEY} ORDER BY event_time) AS period_no
            FROM (
                SELECT *, status IS DISTINCT FROM
                    lag(status) OVER (PARTITION BY {LEG_KEY} ORDER BY event_time) AS changed
                FROM status_observations
            )
        ) GROUP BY ALL
    ) WINDOW leg AS (PARTITION BY {LEG_KEY} ORDER BY period_no)
)"""

# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so reject them with a regex.
_BOOKING_FEED_CTES = rf"""
documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{{')
        AND NOT regexp_matches(
            regexp_replace(raw_line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]')
        THEN raw_line::JSON END AS doc
    FROM booking_lines
),
envelopes AS MATERIALIZED (
    SELECT *, {_json_member("doc", "timestamp")} AS stamp, {_json_member("doc", "event")} AS body
    FROM documents
),
elements AS MATERIALIZED (SELECT *, {_json_member("body", "DataElement")} AS element FROM envelopes),
records AS MATERIALIZED (SELECT *, {_json_member("element", "travelrecord")} AS record FROM elements),
feed_events AS MATERIALIZED (
    SELECT * EXCLUDE (body, element), {_parse_timestamp("stamp")} AS event_time,
        json_extract({_json_member("record", "passengersList")}, '$[*]') AS passenger_list,
        json_extract({_json_member("record", "passengerList")}, '$[*]') AS stand_in_list,
        json_extract({_json_member("record", "productsList")}, '$[*]') AS product_list
    FROM records
),
sent_passengers AS MATERIALIZED (
    SELECT line_id, element_no, stands_in, {_json_member("p", "uci")} AS raw_uci,
        {_json_member("p", "age")} AS raw_age, {_json_member("p", "passengerType")} AS raw_type
    FROM (
        SELECT line_id, passenger_list IS NULL AS stands_in,
            unnest(coalesce(passenger_list, stand_in_list)) AS p,
            generate_subscripts(coalesce(passenger_list, stand_in_list), 1) AS element_no
        FROM feed_events
    )
),
feed_passengers AS MATERIALIZED (
    SELECT *, raw_uci ->> '$' AS uci, {_json_string("raw_type")} AS passenger_type,
        CASE WHEN regexp_full_match(raw_age ->> '$', '[+-]?\d+')
            THEN try_cast(raw_age ->> '$' AS BIGINT) END AS age,
        uci IS NOT NULL AND NOT stands_in AS kept
    FROM sent_passengers
),
sent_products AS MATERIALIZED (
    SELECT line_id, element_no, {_json_member("p", "flight")} AS flight,
        {_json_member("p", "bookingStatus")} AS raw_status
    FROM (
        SELECT line_id, unnest(product_list) AS p,
            generate_subscripts(product_list, 1) AS element_no
        FROM feed_events
    )
),
sent_flights AS MATERIALIZED (
    SELECT *, {_json_member("flight", "operatingAirline")} AS raw_airline,
        {_json_member("flight", "originAirport")} AS raw_origin,
        {_json_member("flight", "destinationAirport")} AS raw_destination,
        {_json_member("flight", "departureDate")} AS raw_departure,
        {_json_member("flight", "arrivalDate")} AS raw_arrival
    FROM sent_products
),
feed_products AS MATERIALIZED (
    SELECT *, {_json_string("raw_status")} AS booking_status,
        {_parse_code("raw_airline", 2)} AS operating_airline,
        {_parse_code("raw_origin", 3)} AS origin_airport,
        {_parse_code("raw_destination", 3)} AS destination_airport,
        {_parse_timestamp("raw_departure")} AS departure_date, {_parse_timestamp("raw_arrival")} AS arrival_date,
        coalesce(lower(booking_status) IN {STATUSES}, false) AS good_status,
        operating_airline IS NOT NULL AND (raw_departure IS NULL OR departure_date IS NOT NULL)
            AND (raw_arrival IS NULL OR arrival_date IS NOT NULL) AS good_flight,
        good_status AND good_flight AS kept
    FROM sent_flights
),
checked_lines AS MATERIALIZED (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'Invalid json'
        WHEN stamp IS NULL THEN 'Missing timestamp'
        WHEN event_time IS NULL THEN 'Invalid timestamp'
        WHEN coalesce(len(passenger_list), 0) = 0 THEN 'Missing or empty list of passengers'
        WHEN coalesce(len(product_list), 0) = 0 THEN 'Missing or empty list of products'
        WHEN kept_passengers = 0
            THEN 'Empty passenger list after processing non-empty json passenger list'
        WHEN kept_products = 0
            THEN 'Empty flight list after processing non-empty json product list'
        END AS error
    FROM feed_events
    LEFT JOIN (SELECT line_id, count(*) FILTER (kept) AS kept_passengers
               FROM feed_passengers GROUP BY ALL) USING (line_id)
    LEFT JOIN (SELECT line_id, count(*) FILTER (kept) AS kept_products
               FROM feed_products GROUP BY ALL) USING (line_id)
),
loaded_bookings AS (
    SELECT line_id, {BOOKING_COLUMNS}
    FROM checked_lines JOIN feed_passengers p USING (line_id) JOIN feed_products f USING (line_id)
    WHERE error IS NULL AND p.kept AND f.kept
)"""

_AIRPORT_FEED_CTES = rf"""
airport_fields AS MATERIALIZED (
    SELECT *, [
        CASE WHEN field LIKE '"%'
            THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
            ELSE field END
        FOR field IN regexp_extract_all(',' || raw_line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
    ] AS f
    FROM airport_lines
),
checked_airports AS MATERIALIZED (
    SELECT line_id, raw_line, f,
        CASE WHEN regexp_full_match(f[1], '\s*[+-]?\d+\s*') THEN try_cast(f[1] AS BIGINT) END
            AS airport_id,
        f[2] AS airport_name, f[3] AS city, f[4] AS country,
        CASE WHEN length(f[5]) = 3 THEN f[5] END AS iata,
        CASE WHEN length(f[6]) = 4 THEN f[6] END AS icao,
        {_parse_bounded_double("f[7]", -90, 90)} AS latitude, {_parse_bounded_double("f[8]", -180, 180)} AS longitude,
        {_parse_bounded_double("f[9]", -1641, 29528)} AS altitude,
        {_parse_bounded_double("f[10]", -26, 26)} AS timezone_hours,
        CASE WHEN upper(f[11]) IN ('E', 'A', 'S', 'O', 'Z', 'N', 'U') THEN upper(f[11]) END AS dst,
        zone AS timezone_string,
        CASE WHEN lower(f[13]) IN ('airport', 'station', 'port', 'unknown') THEN lower(f[13]) END
            AS airport_type,
        CASE WHEN lower(f[14]) IN ('ourairports', 'legacy', 'user') THEN lower(f[14]) END
            AS data_source,
        CASE WHEN raw_line = '' THEN 'Invalid csv'
            WHEN len(f) = 1 THEN 'name is not a string'
            WHEN len(f) = 2 THEN 'city is not a string'
            WHEN latitude IS NULL THEN 'Invalid latitude'
            WHEN longitude IS NULL THEN 'Invalid longitude'
            WHEN altitude IS NULL THEN 'Invalid altitude'
            WHEN airport_type IS NULL OR data_source IS NULL THEN 'Invalid type'
            WHEN airport_id IS NULL THEN 'Invalid airport_id' END AS error
    FROM airport_fields LEFT JOIN zones ON zone = f[12]
),
loaded_airports AS (SELECT line_id, {AIRPORT_COLUMNS} FROM checked_airports WHERE error IS NULL)"""

# WITH clauses for queries over the typed tables, optionally including the raw feeds.
WITH_TABLES = f"WITH RECURSIVE {_TABLE_CTES}"
WITH_BOOKING_FEED = f"{WITH_TABLES}, {_BOOKING_FEED_CTES}"
WITH_AIRPORT_FEED = f"{WITH_TABLES}, {_AIRPORT_FEED_CTES}"
WITH_BOTH_FEEDS = f"{WITH_BOOKING_FEED}, {_AIRPORT_FEED_CTES}"
