"""The analytics layer computed on demand from the base tables, for callers that need only part of it."""

from collections.abc import Callable
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.marts import alerts, risk, rolling, volume
from hazeline.marts.tables import ANOMALIES, FORECAST
from hazeline.operators.series import Series, profile_city_series
from hazeline.sources.tables import (
    AIR_QUALITY_HOURLY,
    CITIES,
    WEATHER_ALERTS,
    WEATHER_HOURLY,
    Table,
)
from hazeline.sources.warehouse import read_table

# Maximum number of city IDs to push down as a scan filter. Larger sets use a semi join.
MAX_PUSHED_IDS = 100


class LiveMarts:
    """Staging views and marts as unmaterialized DataFrames, so a query reads only the columns it uses."""

    def __init__(self, read: Callable[[Table], DataFrame]):
        self.read = read

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "LiveMarts":
        """Create marts backed by the base tables in ``folder``."""
        return cls(partial(read_table, spark, folder))

    def for_name(self, city_name: str) -> "LiveMarts":
        """Return the marts restricted to cities named ``city_name``, with the filter applied at each table scan."""
        matching_cities = self.cities.filter(col("city_name") == city_name).select(
            "city_id"
        )
        city_ids = [city_id for (city_id,) in matching_cities.take(MAX_PUSHED_IDS + 1)]
        if len(city_ids) > MAX_PUSHED_IDS:
            return LiveMarts(
                lambda table: self.read(table).join(
                    matching_cities, "city_id", "left_semi"
                )
            )
        return LiveMarts(
            lambda table: self.read(table).filter(col("city_id").isin(city_ids))
        )

    @cached_property
    def cities(self) -> DataFrame:
        return self.read(CITIES)

    @cached_property
    def weather(self) -> DataFrame:
        return risk.drop_null_observation_times(self.read(WEATHER_HOURLY))

    @cached_property
    def air(self) -> DataFrame:
        return risk.drop_null_observation_times(self.read(AIR_QUALITY_HOURLY))

    @cached_property
    def series(self) -> Series:
        """Time series profile of the air-quality table, which has the same hours as the risk mart but needs no join."""
        return profile_city_series(self.air)

    def hourly_risk(self) -> DataFrame:
        """Return the hourly risk mart."""
        return risk.city_hourly_risk(self.air, self.weather, self.cities)

    def latest_risk(self) -> DataFrame:
        """Return the latest-risk mart. The latest readings are selected first, so only one row per city is joined."""
        latest_readings, weather = risk.prefilter_weather(
            risk.get_latest_readings(self.air), self.weather
        )
        return risk.with_first_rank(
            risk.city_hourly_risk(latest_readings, weather, self.cities)
        )

    def anomalies(self, score_filter: Column | None = None) -> DataFrame:
        """Return the anomaly mart. An optional, highly selective ``score_filter`` also prefilters the weather join."""
        scores, weather = self.aqi_scores(), self.weather
        if score_filter is not None:
            scores, weather = risk.prefilter_weather(
                scores.filter(score_filter), weather
            )
        return self.with_city(risk.scored_hours(scores, weather)).selectExpr(
            *ANOMALIES.columns
        )

    def forecast(self) -> DataFrame:
        """Return the forecast mart."""
        return self.with_city(
            risk.scored_hours(self.aqi_baselines(), self.weather)
        ).selectExpr(*FORECAST.columns)

    def city_alerts(self, as_of: datetime) -> DataFrame:
        """Return the alert mart."""
        return alerts.city_weather_alerts(self.cities, self.read(WEATHER_ALERTS), as_of)

    def quality_summary(self) -> DataFrame:
        """Return the data quality monitoring mart."""
        raw_weather = self.read(WEATHER_HOURLY)
        raw_air = self.read(AIR_QUALITY_HOURLY)
        return volume.data_quality_summary(raw_weather, raw_air, self.hourly_risk())

    # Intermediate results of the hourly marts, for queries that need no weather or aggregate before joining cities.

    def scored_hours(self) -> DataFrame:
        return risk.scored_hours(self.air, self.weather)

    def aqi_scores(self) -> DataFrame:
        return rolling.with_anomaly_scores(self.air, self.series)

    def aqi_baselines(self) -> DataFrame:
        return rolling.with_baseline_forecast(self.air, self.series)

    def with_city(self, rows: DataFrame) -> DataFrame:
        return risk.with_city(rows, self.cities, self.air)
