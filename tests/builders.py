"""Test data builders. All passengers, airports and bookings are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paxledger.sources.dataset import TABLE_SCHEMAS, table_path

# Sentinel for a JSON key that should be omitted.
ABSENT = object()


def at(text: str | None) -> dt.datetime | None:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return text and dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def booking(**changes: object) -> dict:
    """Build a confirmed KL booking from Amsterdam to Tokyo. Timestamps may be given as strings."""
    row = {
        "event_time": "2019-05-01 09:00",
        "uci": "P1",
        "age": 40,
        "passenger_type": "ADT",
        "booking_status": "CONFIRMED",
        "operating_airline": "KL",
        "origin_airport": "AMS",
        "destination_airport": "NRT",
        "departure_date": "2019-05-31 09:00",
        "arrival_date": "2019-05-31 20:00",
    } | changes
    timestamp_columns = ("event_time", "departure_date", "arrival_date")
    return row | {
        name: at(row[name]) for name in timestamp_columns if isinstance(row[name], str)
    }


def airport(
    airport_id: int,
    iata: str | None,
    country: str,
    timezone: str | None,
    latitude: float = 0,
    longitude: float = 0,
    **changes: object,
) -> dict:
    return {
        "airport_id": airport_id,
        "airport_name": f"Field {airport_id}",
        "city": "Town",
        "country": country,
        "iata": iata,
        "icao": None,
        "latitude": round(Decimal(latitude), 9),
        "longitude": round(Decimal(longitude), 9),
        "altitude": Decimal(0),
        "timezone_hours": None,
        "dst": None,
        "timezone_string": timezone,
        "airport_type": "airport",
        "data_source": "user",
    } | changes


AIRPORTS = [
    airport(1, "AMS", "Netherlands", "Europe/Amsterdam", 52.3, 4.76),
    airport(2, "NRT", "Japan", "Asia/Tokyo", 35.76, 140.39),
    airport(3, "LIM", "Peru", "America/Lima", -12.02, -77.11),
    airport(4, "NOZ", "Atlantis", None),
]
# AIRPORTS moved to the equator to simplify distances: NRT and LIM are a quarter circle from AMS.
EQUATOR_AIRPORTS = [
    row | {"latitude": Decimal(0), "longitude": Decimal(longitude)}
    for row, longitude in zip(AIRPORTS, (0, 90, -90, 60), strict=True)
]
QUARTER_CIRCUMFERENCE_KM = 6371 * math.pi / 2


def airport_line(row: dict) -> str:
    """Serialize an airport row as a raw CSV line."""

    def format_field(value: object) -> str:
        if value is None:
            return r"\N"
        return (
            '"{}"'.format(value.replace('"', '""'))
            if isinstance(value, str)
            else str(value)
        )

    return ",".join(map(format_field, row.values()))


def _drop_absent(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}


def passenger(**changes: object) -> dict:
    return _drop_absent({"uci": "P1", "age": 40, "passengerType": "ADT"} | changes)


def product(status: object = "CONFIRMED", **changes: object) -> dict:
    flight = {
        "operatingAirline": "KL",
        "originAirport": "AMS",
        "destinationAirport": "NRT",
        "departureDate": "2019-05-31T09:00:00Z",
        "arrivalDate": "2019-05-31T20:00:00Z",
    }
    return _drop_absent(
        {"bookingStatus": status, "flight": _drop_absent(flight | changes)}
    )


def event_line(timestamp: object = "2019-05-01T09:00:00Z", **changes: object) -> str:
    """Build a JSON event that parses to ``booking()``; ``changes`` override its travel record."""
    record = _drop_absent(
        {"passengersList": [passenger()], "productsList": [product()]} | changes
    )
    event = {"timestamp": timestamp, "event": {"DataElement": {"travelrecord": record}}}
    return json.dumps(_drop_absent(event), ensure_ascii=False)


def make_feed_rows(lines: Iterable[tuple[str, dt.datetime]]) -> list[dict]:
    """Build raw feed rows from ``(raw_line, received_at)`` pairs."""
    return [
        {
            "line_id": line_id,
            "file_name": "feed",
            "received_at": received_at,
            "raw_line": raw_line,
        }
        for line_id, (raw_line, received_at) in enumerate(lines)
    ]


def segment(
    number: int | None, status: str = "CONFIRMED", cabin: str = "Y", **changes
) -> dict:
    """Build a product struct for a nested event, using the flight from ``booking()``."""
    flight = booking(marketing_airline="KL", flight_number="861") | changes
    return {
        "segment_no": number,
        "booking_status": status,
        "transport_class": cabin,
        "flight": flight,
    }


def version(
    event_id: int,
    record_id: int,
    envelope_number: int | None,
    passengers: Iterable[str | None] = ("P1",),
    products: Iterable[dict | None] | None = None,
) -> dict:
    """Build a nested booking event. None in either list becomes a null array element."""
    return {
        "event_id": event_id,
        "record_id": record_id,
        "envelope_number": envelope_number,
        "event_time": booking()["event_time"],
        "passengers": [
            uci and {"uci": uci, "age": 40, "passenger_type": "ADT"}
            for uci in passengers
        ],
        "products": [segment(1)] if products is None else list(products),
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_raw_lines_df(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    """Build a DataFrame with each line as ``raw_line`` and its index as ``line_id``."""
    rows = (
        {"line_id": line_id, "raw_line": line} for line_id, line in enumerate(lines)
    )
    return make_df(spark, "airport_lines", rows)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_stream_file(folder: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write one Parquet file to a stream's source directory."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), folder / f"{uuid.uuid4().hex}.parquet"
    )


def write_dataset(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a dataset with the given tables, leaving all other tables empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)
