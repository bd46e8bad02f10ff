"""Schemas of the warehouse tables and their input feeds."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    data_type: str
    description: str
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """Columns and physical layout of a warehouse table.

    Rows are stored in ``cluster_by`` order. If ``month_partition`` is set, the table is also
    partitioned by a derived column of that name: the UTC month of the first clustering
    column.
    """

    columns: tuple[ColumnSpec, ...]
    cluster_by: tuple[str, ...]
    month_partition: str | None = None

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column.name} {column.data_type}" for column in self.columns)


MEASURE_TYPE = "decimal(38,9)"
ARRIVAL_MONTH = "arrival_month"

BOOKINGS = TableSpec(
    columns=(
        ColumnSpec(
            "event_time", "timestamp", "Moment of the booking event", required=True
        ),
        ColumnSpec("uci", "string", "Passenger id", required=True),
        ColumnSpec("age", "bigint", "Years of age, as stated in the event"),
        ColumnSpec("passenger_type", "string", "Fare category, usually ADT or CHD"),
        ColumnSpec(
            "booking_status", "string", "State of the leg at this event", required=True
        ),
        ColumnSpec(
            "operating_airline",
            "string",
            "Carrier that flies the leg",
            required=True,
            max_length=2,
        ),
        ColumnSpec(
            "origin_airport", "string", "Where the leg starts (IATA)", max_length=3
        ),
        ColumnSpec(
            "destination_airport", "string", "Where the leg ends (IATA)", max_length=3
        ),
        ColumnSpec("departure_date", "timestamp", "Scheduled take-off"),
        ColumnSpec("arrival_date", "timestamp", "Scheduled landing"),
    ),
    cluster_by=("arrival_date", "destination_airport"),
    month_partition=ARRIVAL_MONTH,
)

AIRPORTS = TableSpec(
    columns=(
        ColumnSpec(
            "airport_id", "bigint", "Number of the place in the delivery", required=True
        ),
        ColumnSpec("airport_name", "string", "What the place is called", required=True),
        ColumnSpec("city", "string", "Town that it serves", required=True),
        ColumnSpec(
            "country", "string", "Country that reports count it under", required=True
        ),
        ColumnSpec(
            "iata", "string", "Code that bookings use; may be shared", max_length=3
        ),
        ColumnSpec(
            "icao", "string", "Code that air traffic control uses", max_length=4
        ),
        ColumnSpec(
            "latitude", MEASURE_TYPE, "Degrees north of the equator", required=True
        ),
        ColumnSpec(
            "longitude", MEASURE_TYPE, "Degrees east of Greenwich", required=True
        ),
        ColumnSpec("altitude", MEASURE_TYPE, "Feet above sea level", required=True),
        ColumnSpec("timezone_hours", MEASURE_TYPE, "Standard time minus UTC, in hours"),
        ColumnSpec("dst", "string", "Letter of the daylight saving rule", max_length=1),
        ColumnSpec(
            "timezone_string", "string", "IANA zone that local times are computed in"
        ),
        ColumnSpec(
            "airport_type", "string", "Kind of place, such as station", required=True
        ),
        ColumnSpec("data_source", "string", "Who contributed the record"),
    ),
    cluster_by=("iata",),
)

BOOKING_LINES_SCHEMA = (
    "line_id bigint, file_name string, received_at timestamp, raw_line string"
)
# Columns that trace a streamed row to its source line and file.
LINEAGE_COLUMNS = ("line_id", "file_name")
LINEAGE_SCHEMA = "line_id bigint, file_name string"
REJECTS_SCHEMA = "raw_line string, error string"
AIRPORT_LINES_SCHEMA = "line_id bigint, raw_line string"
BOOKING_UPDATES_SCHEMA = f"{BOOKINGS.schema}, batch_no int"
REPORT_REQUESTS_SCHEMA = "request_id bigint, start_date string, end_date string"
ERASURE_REQUESTS_SCHEMA = (
    "erasure_id bigint, uci string, requested_at timestamp, action string"
)
ROUTE_LAUNCHES_SCHEMA = (
    "launch_id bigint, origin_airport string, destination_airport string, opens_on date"
)
BOOKING_EVENTS_SCHEMA = """
    event_id bigint,
    record_id bigint,
    envelope_number int,
    event_time timestamp,
    passengers array<struct<uci: string, age: bigint, passenger_type: string>>,
    products array<struct<
        segment_no: int,
        booking_status: string,
        booking_class: string,
        transport_class: string,
        flight: struct<
            marketing_airline: string,
            operating_airline: string,
            flight_number: string,
            origin_airport: string,
            destination_airport: string,
            departure_date: timestamp,
            arrival_date: timestamp
        >
    >>
"""
REPORT_SCHEMA = "season string, weekday string, destination_country string, passengers_per_country bigint"
