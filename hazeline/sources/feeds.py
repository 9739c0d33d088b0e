"""Definitions of the three feeds: target tables, city coverage and request construction."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    map_from_arrays,
    regexp_replace,
    struct,
    try_element_at,
)

from hazeline.sources import tables
from hazeline.sources.tables import Table

# Feed settings: days per hourly response, timeout per attempt, the linear backoff step added
# after each failed attempt, and the only country for which alerts are available.
FORECAST_DAYS = 2
TIMEOUT_SECONDS = 60
BACKOFF_STEP_SECONDS = 10
ALERT_COUNTRY = "United States"


@dataclass(frozen=True, eq=False)
class Feed:
    """An HTTP feed, its raw target table and the updates table in which its flattened rows are delivered."""

    source: str
    table: Table
    updates: Table
    base_url: str
    max_attempts: int
    endpoint: str | None = None
    accept_header: str | None = None
    measures: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_hourly(self) -> bool:
        return bool(self.measures)


WEATHER = Feed(
    source="weather",
    table=tables.WEATHER_HOURLY,
    updates=tables.WEATHER_UPDATES,
    base_url="https://weather.example/v1/forecast",
    max_attempts=3,
    endpoint="forecast",
    measures=tables.WEATHER_MEASURES,
)
AIR_QUALITY = Feed(
    source="air_quality",
    table=tables.AIR_QUALITY_HOURLY,
    updates=tables.AIR_QUALITY_UPDATES,
    base_url="https://air.example/v1/air-quality",
    max_attempts=3,
    endpoint="air-quality",
    measures=tables.AIR_MEASURES,
)
ALERTS = Feed(
    source="alerts",
    table=tables.WEATHER_ALERTS,
    updates=tables.ALERT_UPDATES,
    base_url="https://alerts.example/alerts/active",
    max_attempts=1,
    accept_header="application/geo+json",
)

# Listed in load order.
FEEDS = (WEATHER, AIR_QUALITY, ALERTS)
HOURLY_FEEDS = (WEATHER, AIR_QUALITY)


def value_for_source(values_by_feed: Mapping[Feed, object]) -> Column:
    """Look up the value for each row's ``source``, returning null for unmapped sources."""
    sources = lit([feed.source for feed in values_by_feed])
    return try_element_at(
        map_from_arrays(sources, lit(list(values_by_feed.values()))), col("source")
    )


def is_served(source: Column) -> Column:
    """Return a predicate matching the cities for which the feed named by ``source`` is polled."""
    is_covered = (source != ALERTS.source) | (col("country") == ALERT_COUNTRY)
    return (col("is_active") & is_covered).eqNullSafe(True)


def get_polled_cities(cities_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the cities for which a feed is polled, sorted by name, with coordinates cast to double."""
    coordinates = {name: col(name).cast("double") for name in ("latitude", "longitude")}
    polled_df = cities_df.filter(is_served(lit(feed.source))).drop(
        "is_active", "created_at"
    )
    return polled_df.withColumns(coordinates).orderBy("city_name", "city_id")


def plan_requests(
    cities_df: DataFrame, base_urls: Mapping[str, str] | None = None
) -> DataFrame:
    """Build the requests for one polling run. ``base_urls`` overrides the base URL per source."""
    latitude = _format_coordinate("latitude")
    longitude = _format_coordinate("longitude")

    def build_request(feed: Feed) -> Column:
        base_url = (base_urls or {}).get(feed.source, feed.base_url)
        if feed.is_hourly:
            query_params = {
                "hourly": ",".join(feed.measures),
                "forecast_days": FORECAST_DAYS,
                "timezone": "auto",
            }
            prefix = "latitude="
            separator = "&longitude="
            suffix = f"&{urlencode(query_params)}"
        else:
            prefix, separator, suffix = "point=", "%2C", ""
        url_prefix = f"{base_url}{'&' if '?' in base_url else '?'}{prefix}"
        return struct(
            lit(feed.source).alias("source"),
            "city_id",
            "city_name",
            concat(
                lit(url_prefix), latitude, lit(separator), longitude, lit(suffix)
            ).alias("request_url"),
            lit(feed.accept_header).cast("string").alias("accept_header"),
            lit(feed.max_attempts).alias("max_attempts"),
            lit(TIMEOUT_SECONDS).alias("timeout_seconds"),
        )

    candidates_df = cities_df.select(
        "is_active", "country", inline(array(*map(build_request, FEEDS)))
    )
    return candidates_df.filter(is_served(col("source"))).drop("is_active", "country")


def _format_coordinate(column_name: str) -> Column:
    """Format a coordinate as a plain decimal, trimming trailing zeros but keeping at least one decimal place."""
    return regexp_replace(col(column_name).cast("string"), r"(\.\d+?)0*$", "$1")
