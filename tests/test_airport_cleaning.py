"""Tests for the airport validation rules. The malformed lines are synthetic."""

import csv
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paxledger.cleaning.airports import airport_issues, check_airport_lines
from paxledger.functions.csv_fields import split_fields, unquote
from paxledger.schemas import AIRPORTS
from tests.builders import make_raw_lines_df
from tests.compare import assert_same_rows

VALID_LINE = '1,"Hub","Town","Land","AMS","EHAM",52.3,4.76,-11,1,"E","Europe/Amsterdam","airport","User"'


def line(**overrides):
    return ",".join(
        (
            dict(zip(AIRPORTS.names, VALID_LINE.split(","), strict=True)) | overrides
        ).values()
    )


CASES = {
    "": {"error": "Invalid csv"},
    " ": {"error": "name is not a string"},
    '1,"Hub, Town': {"error": "city is not a string"},
    ",,": {"error": "Invalid latitude"},
    ",".join(AIRPORTS.names): {"error": "Invalid latitude"},
    line(latitude="90.1", longitude="x"): {"error": "Invalid latitude"},
    line(latitude="nan"): {"error": "Invalid latitude"},
    line(latitude="1f"): {"error": "Invalid latitude"},
    line(longitude="-inf"): {"error": "Invalid longitude"},
    line(altitude="29529"): {"error": "Invalid altitude"},
    line(altitude="1e999"): {"error": "Invalid altitude"},
    line(airport_type='"airport "'): {"error": "Invalid type"},
    line(data_source='"web"', airport_id="x"): {"error": "Invalid type"},
    line(airport_id="1.0"): {"error": "Invalid airport_id"},
    line(airport_id=str(2**63)): {"error": "Invalid airport_id"},
    f"{VALID_LINE},surplus": {"airport_id": 1, "data_source": "user"},
    VALID_LINE[:-1]: {"data_source": "user"},
    line(airport_name=r'" A, ""B"" \"'): {"airport_name": ' A, "B" \\'},
    line(city="", country=r"\N"): {"city": "", "country": r"\N"},
    line(iata=r"\N", icao='"ABC"'): {"iata": None, "icao": None},
    line(iata='"ÅÖ𝐋"'): {"iata": "ÅÖ𝐋"},
    line(latitude="-90", longitude="+180", altitude="-1641"): {
        "latitude": -90,
        "longitude": 180,
    },
    line(latitude=" 5.23e1 "): {"latitude": Decimal("52.3")},
    line(latitude="52.3086013796"): {"latitude": Decimal("52.308601380")},
    line(timezone_hours="27", dst='"X"'): {"timezone_hours": None, "dst": None},
    line(timezone_hours="5.75", dst="u"): {
        "timezone_hours": Decimal("5.75"),
        "dst": "U",
    },
    line(timezone_string='"+01:00"'): {"timezone_string": None},
    line(timezone_string='"PST"'): {"timezone_string": None},
    line(timezone_string='"europe/paris"'): {"timezone_string": None},
    line(timezone_string='"EST"'): {"timezone_string": "EST"},
    line(airport_type='"STATION"'): {"airport_type": "station"},
}


@pytest.fixture(scope="module")
def checked(spark):
    rows = check_airport_lines(make_raw_lines_df(spark, list(CASES))).collect()
    return {list(CASES)[row.line_id]: row for row in rows}


@pytest.mark.parametrize("text", CASES)
def test_parses_and_validates_line(checked, text):
    expected = {"error": None} | CASES[text]
    assert {name: checked[text][name] for name in expected} == expected


def test_split_fields_matches_csv_module_on_random_text(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices('a,"" \\$', k=rng.randint(1, 12))) for _ in range(2000)
    ]
    texts.append('"{}",x'.format('a"",' * 20_000))
    fields_df = make_raw_lines_df(spark, texts).select(
        "raw_line", F.transform(split_fields(F.col("raw_line")), unquote)
    )
    for text, actual in fields_df.collect():
        assert actual == next(csv.reader([text])), text


def test_issues_report_every_missing_or_invalid_field(spark):
    text = line(airport_id="", icao=r"\N", latitude="91", data_source='"web"')
    assert_same_rows(
        airport_issues(make_raw_lines_df(spark, [text, "", VALID_LINE])),
        [
            ("airport_id", "", "missing", "rejected"),
            ("icao", r"\N", "missing", "nulled"),
            ("latitude", "91", "invalid", "rejected"),
            ("data_source", "web", "invalid", "rejected"),
        ],
    )
