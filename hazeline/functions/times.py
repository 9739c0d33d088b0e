"""Timestamp utilities that are independent of the Spark session time zone."""

import json
from datetime import UTC, datetime
from functools import lru_cache
from zoneinfo import ZoneInfo, available_timezones

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    convert_timezone,
    expr,
    floor,
    from_json,
    lit,
    make_dt_interval,
    regexp_extract,
    substring,
    try_element_at,
)

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS

# Time zone and suffix used to display timestamps in reports.
DISPLAY_ZONE = "America/Denver"
DISPLAY_SUFFIX = "MT"

_EPOCH = datetime(1970, 1, 1)
_ISO_TIME_PATTERN = (
    r"\A(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d)?)(?:Z|[+-]\d\d:\d\d)?\z"
)


def at(moment: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal, converting timezone-aware datetimes to UTC."""
    if moment.tzinfo:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def wall_clock(text: Column | str) -> Column:
    """Parse an ISO 8601 string as TIMESTAMP_NTZ, ignoring any UTC offset; null if unparseable."""
    return regexp_extract(text, _ISO_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def is_invalid_timestamp(text: Column) -> Column:
    """Check whether a timestamp string is non-null and non-empty but cannot be parsed."""
    return text.isNotNull() & (text != "") & wall_clock(text).isNull()


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock microseconds from ``start`` to ``end``, ignoring daylight saving time."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def epoch_micros(time: str) -> Column:
    """Convert a wall-clock timestamp to microseconds since the epoch, preserving order and intervals."""
    return micros_between(at(_EPOCH), col(time))


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from ``start`` to ``end``, rounded down."""
    return floor(micros_between(start, end) / MINUTE_MICROS)


def display_time(
    time: Column | str, zone: str = DISPLAY_ZONE, suffix: str = DISPLAY_SUFFIX
) -> Column:
    """Format a UTC timestamp in ``zone`` to the minute, e.g. ``2025-11-01 06:00 MT``. Nulls are preserved."""
    local_ts = convert_timezone(lit("UTC"), lit(zone), time)
    return concat(substring(local_ts.cast("string"), 1, 16), lit(f" {suffix}"))


def local_time(moment: datetime, zone: Column) -> Column:
    """Convert a UTC datetime to local time in each row's IANA time zone; null for an unknown zone.

    Spark's built-in conversion fails on unknown names and accepts abbreviations that are not IANA zones.
    """
    offset_seconds = try_element_at(
        from_json(lit(_build_zone_offsets_json(moment)), "map<string,int>"), zone
    )
    return at(moment) + make_dt_interval(secs=offset_seconds)


@lru_cache(maxsize=4)
def _build_zone_offsets_json(moment: datetime) -> str:
    """Build a JSON object mapping each IANA zone to its UTC offset in seconds at ``moment``."""
    instant = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    zones = sorted(available_timezones() - {"localtime", "Factory"})
    offsets = {zone: instant.astimezone(ZoneInfo(zone)).utcoffset() for zone in zones}
    return json.dumps(
        {zone: int(offset.total_seconds()) for zone, offset in offsets.items()}
    )
