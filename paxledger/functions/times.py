"""Date, duration and calendar helpers that are independent of the session time zone."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the precision of a timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
# Three months each, starting in December, regardless of hemisphere.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")

_EPOCH = dt.date(1970, 1, 1)
# The feed's timestamp format, e.g. 2019-04-01T09:05:00.250Z. Year 0 is invalid.
_INSTANT_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d?-\d\d?[Tt]\d\d?:\d\d?:\d\d?(?:\.\d{1,6})?[Zz]\z"
)
_COMPACT_DATE_PATTERN = r"(?!0000)[0-9]{8}"


def parse_instant(text: Column) -> Column:
    """Parse a UTC feed timestamp, or return null. A plain cast would also accept offsets."""
    return F.when(text.rlike(_INSTANT_PATTERN), F.upper(text).try_cast("timestamp"))


def parse_compact_date(text: Column) -> Column:
    """Parse a date in strict YYYYMMDD format, or return null."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(
        text.rlike(rf"\A{_COMPACT_DATE_PATTERN}\z"), iso_date.try_cast("date")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds. Divide by ``MINUTE``, ``HOUR`` or ``DAY`` for other units."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_micros(timestamp: Column | str, micros: int) -> Column:
    """Add microseconds to a timestamp. Adding an interval would apply the session's DST rules."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_midnight(day: dt.date, plus_days: int = 0) -> Column:
    """Return the start of a UTC day as a constant timestamp that allows predicate pushdown."""
    return F.timestamp_micros(F.lit(((day - _EPOCH).days + plus_days) * DAY))


def season(day: Column | str) -> Column:
    return F.get(F.lit(list(SEASONS)), (F.month(day) % 12 / 3).cast("int"))


def weekday(day: Column | str) -> Column:
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(day))


def calendar_labels(day: Column | str) -> dict[str, Column]:
    """Return the ``season`` and ``weekday`` columns of a date, for use with ``withColumns``."""
    return {"season": season(day), "weekday": weekday(day)}


def compact_date(text: str) -> dt.date:
    """Parse a job parameter in YYYYMMDD format."""
    try:
        if re.fullmatch(_COMPACT_DATE_PATTERN, text):
            return dt.date.fromisoformat(text)
    except ValueError:
        pass
    raise ValueError(f"expected a real date written as YYYYMMDD, got {text!r}")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``. A reversed range is empty."""

    start: dt.date
    end: dt.date

    @classmethod
    def parse(cls, start: str, end: str) -> DateRange:
        return cls(compact_date(start), compact_date(end))

    def holds(self, timestamp: Column) -> Column:
        """Check whether the timestamp's UTC date is in range. Supports Parquet predicate pushdown."""
        return (timestamp >= utc_midnight(self.start)) & (
            timestamp < utc_midnight(self.end, 1)
        )

    def touches(self, month_start: Column) -> Column:
        """Check whether the month beginning on ``month_start`` overlaps the range."""
        return month_start.between(self.start.replace(day=1), self.end)

    def days(self) -> Column:
        """Return an array of all dates in the range."""
        num_days = (self.end - self.start).days + 1
        return F.transform(
            F.array_repeat(F.lit(self.start), num_days),
            lambda day, offset: F.date_add(day, offset),
        )
