"""Schemas of the warehouse tables and of the input datasets that feed them.

``observation_time``, ``effective_at`` and ``expires_at`` are local wall-clock times; all other times
are UTC.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

TIMESTAMP_TYPE = "timestamp_ntz"
MEASURE_TYPE = "decimal(12,4)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, its columns with their SQL types, and its storage layout."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    #: Optional column to partition on: by calendar week, or by hash if ``buckets`` is set.
    partitioned_on: str | None = None
    #: Internal lineage columns that writers store alongside the public ones.
    lineage: Mapping[str, str] = field(default_factory=dict)
    buckets: int | None = None

    @property
    def partition_column(self) -> str:
        return "bucket" if self.buckets else "week"

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def stored_types(self) -> dict[str, str]:
        return {**self.types, **self.lineage}

    def types_of(self, *columns: str) -> dict[str, str]:
        return {column: self.types[column] for column in columns}


def to_ddl(types: Mapping[str, str]) -> str:
    """Format columns and their types as a DDL schema string."""
    return ", ".join(f"{column} {sql_type}" for column, sql_type in types.items())


# The hourly variables of each feed, in the order in which they are requested and stored.
WEATHER_MEASURES = {
    "temperature_2m": MEASURE_TYPE,
    "relative_humidity_2m": MEASURE_TYPE,
    "apparent_temperature": MEASURE_TYPE,
    "precipitation": MEASURE_TYPE,
    "rain": MEASURE_TYPE,
    "weather_code": "int",
    "cloud_cover": MEASURE_TYPE,
    "wind_speed_10m": MEASURE_TYPE,
    "wind_gusts_10m": MEASURE_TYPE,
    "surface_pressure": MEASURE_TYPE,
}
AIR_MEASURES = {
    "us_aqi": MEASURE_TYPE,
    "pm10": MEASURE_TYPE,
    "pm2_5": MEASURE_TYPE,
    "carbon_monoxide": MEASURE_TYPE,
    "nitrogen_dioxide": MEASURE_TYPE,
    "sulphur_dioxide": MEASURE_TYPE,
    "ozone": MEASURE_TYPE,
    "uv_index": MEASURE_TYPE,
}

HOUR_KEY = ("city_id", "observation_time")

_HOUR_KEY_TYPES = {"city_id": "bigint", "observation_time": TIMESTAMP_TYPE}
_LOCATION_TYPES = {
    "city_name": "string",
    "state_region": "string",
    "country": "string",
    "latitude": "decimal(9,6)",
    "longitude": "decimal(9,6)",
    "timezone": "string",
}
_ALERT_TYPES = {
    "alert_id": "string",
    "city_id": "bigint",
    "event": "string",
    "headline": "string",
    "severity": "string",
    "urgency": "string",
    "certainty": "string",
    "status": "string",
    "effective_at": TIMESTAMP_TYPE,
    "expires_at": TIMESTAMP_TYPE,
    "area_desc": "string",
    "instruction": "string",
    "response_json": "string",
}
_HTTP_EXCHANGE_TYPES = {
    "request_url": "string",
    "status_code": "int",
    "response_json": "string",
}


def _define_raw_table(
    name: str,
    payload_types: Mapping[str, str],
    key: tuple[str, ...],
    partitioned_on: str,
) -> Table:
    """Define a raw table. Streaming writes record each row's update ID to preserve order across micro-batches."""
    types = {**payload_types, "source": "string", "ingested_at": TIMESTAMP_TYPE}
    return Table(
        name, types, key, partitioned_on, lineage={"streamed_update_id": "bigint"}
    )


def _define_updates_table(name: str, payload_types: Mapping[str, str]) -> Table:
    return Table(
        name,
        {"update_id": "bigint", **payload_types, "ingested_at": TIMESTAMP_TYPE},
        ("update_id",),
    )


CITIES = Table(
    "cities",
    {
        "city_id": "bigint",
        **_LOCATION_TYPES,
        "is_active": "boolean",
        "created_at": TIMESTAMP_TYPE,
    },
    ("city_id",),
)
WEATHER_HOURLY = _define_raw_table(
    "weather_hourly", _HOUR_KEY_TYPES | WEATHER_MEASURES, HOUR_KEY, "observation_time"
)
AIR_QUALITY_HOURLY = _define_raw_table(
    "air_quality_hourly", _HOUR_KEY_TYPES | AIR_MEASURES, HOUR_KEY, "observation_time"
)
WEATHER_ALERTS = _define_raw_table(
    "weather_alerts", _ALERT_TYPES, ("alert_id",), "ingested_at"
)
API_REQUESTS = Table(
    "api_requests",
    {
        "request_id": "bigint",
        "source": "string",
        "endpoint": "string",
        "city_id": "bigint",
        **_HTTP_EXCHANGE_TYPES,
        "requested_at": TIMESTAMP_TYPE,
    },
    key=("request_id",),
    partitioned_on="requested_at",
    lineage={"run_id": "bigint", "response_id": "bigint"},
)
BASE_TABLES = (CITIES, API_REQUESTS, WEATHER_HOURLY, AIR_QUALITY_HOURLY, WEATHER_ALERTS)

INCOMING_CITIES = Table(
    "incoming_cities", {"entry_id": "bigint", **_LOCATION_TYPES}, ("entry_id",)
)
FEED_RESPONSES = Table(
    "feed_responses",
    {
        "response_id": "bigint",
        "run_id": "bigint",
        "run_at": TIMESTAMP_TYPE,
        "source": "string",
        "city_id": "bigint",
        "attempt": "int",
        **_HTTP_EXCHANGE_TYPES,
    },
    key=("response_id",),
)
WEATHER_UPDATES = _define_updates_table(
    "weather_updates", _HOUR_KEY_TYPES | WEATHER_MEASURES
)
AIR_QUALITY_UPDATES = _define_updates_table(
    "air_quality_updates", _HOUR_KEY_TYPES | AIR_MEASURES
)
ALERT_UPDATES = _define_updates_table("alert_updates", _ALERT_TYPES)
