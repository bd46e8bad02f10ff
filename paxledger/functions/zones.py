"""Local time conversion with per-row time zones."""

from __future__ import annotations

import functools

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from paxledger.functions.columns import map_lookup
from paxledger.functions.times import utc_date

# IANA names that Java does not list, mapped to zones with the same rules.
_ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "MST": "Etc/GMT+7",
    "HST": "Etc/GMT+10",
    "GMT+0": "UTC",
    "GMT-0": "UTC",
    "Factory": "UTC",
    "ROC": "Asia/Taipei",
}


@functools.cache
def zone_names() -> tuple[str, ...]:
    """Return the IANA zone names, read from Spark's JVM so that none is too new for Spark."""
    java = SparkSession.active()._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    return tuple(
        sorted(
            name
            for name in {*zone_ids, *_ZONE_ALIASES}
            if not name.startswith("SystemV/")
        )
    )


def is_zone_name(text: Column) -> Column:
    """Check for an exact IANA zone name. Spark itself would also accept PST or +01:00."""
    return F.array_contains(F.split(F.lit(" ".join(zone_names())), " "), text)


def resolve_timezone(text: Column) -> Column:
    """Resolve a name to a supported time zone, or null where Spark would raise or guess."""
    return F.when(is_zone_name(text), F.coalesce(map_lookup(text, _ZONE_ALIASES), text))


def local_date(timestamp_col: str, zone_col: str) -> Column:
    """Return the local date of ``timestamp_col`` in the time zone given by ``zone_col``."""
    return utc_date(F.from_utc_timestamp(timestamp_col, F.col(zone_col)))


def local_time(timestamp_col: str, zone_col: str) -> Column:
    """Like ``local_date``, but return the full wall-clock time as a ``timestamp_ntz``."""
    local_micros = F.unix_micros(F.from_utc_timestamp(timestamp_col, F.col(zone_col)))
    return F.timestamp_add(
        "MICROSECOND", local_micros, F.lit("1970-01-01").cast("timestamp_ntz")
    )
