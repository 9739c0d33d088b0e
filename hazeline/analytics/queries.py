"""Named analytics queries over the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.analytics import alerts, forecasts, pollutants, trends, what_if
from hazeline.defaults import STORED_AS_OF
from hazeline.marts.live import LiveMarts
from hazeline.marts.risk import filter_known_cities
from hazeline.sources.tables import (
    AIR_QUALITY_UPDATES,
    ALERT_UPDATES,
    CITIES,
    WEATHER_ALERTS,
    WEATHER_UPDATES,
)
from hazeline.sources.warehouse import read_table


def current_city_conditions(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Return each city's risk at its current local hour, together with its active alerts."""
    marts = LiveMarts.of(spark, data_dir)
    return trends.get_current_conditions(
        marts.air, marts.weather, marts.cities, marts.city_alerts(as_of), as_of
    )


def daily_city_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize air quality, weather and risk per city and day, with the day-over-day change in peak AQI."""
    marts = LiveMarts.of(spark, data_dir)
    return trends.daily_city_trends(marts.scored_hours(), marts.cities)


def daily_top_risk_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cities with the highest peak risk on each day."""
    marts = LiveMarts.of(spark, data_dir)
    return trends.daily_top_risk_cities(marts.scored_hours(), marts.cities)


def regional_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours per risk label by region, by country and overall."""
    marts = LiveMarts.of(spark, data_dir)
    return trends.regional_risk_segments(marts.scored_hours(), marts.cities)


def unhealthy_air_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's runs of consecutive hours with an AQI above 100, with their duration and peak."""
    return trends.unhealthy_air_episodes(LiveMarts.of(spark, data_dir).air)


def aqi_anomalies_by_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each AQI reading against the preceding 24-hour time window rather than the preceding 24 rows."""
    return trends.detect_time_window_anomalies(LiveMarts.of(spark, data_dir).air)


def pollutant_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each pollutant by country and local hour of day."""
    marts = LiveMarts.of(spark, data_dir)
    return pollutants.compute_hourly_profile(marts.air, marts.cities)


def approx_pollutant_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the AQI and main pollutants by country and day."""
    marts = LiveMarts.of(spark, data_dir)
    return pollutants.compute_daily_percentiles(marts.air, marts.cities)


def weather_pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each city's pollutant levels with temperature, wind, humidity and precipitation."""
    marts = LiveMarts.of(spark, data_dir)
    return pollutants.compute_weather_correlation(marts.air, marts.weather)


def risk_during_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each alert, aggregate the AQI, risk score and wind gusts in its city while it was active."""
    marts = LiveMarts.of(spark, data_dir)
    return alerts.risk_during_alerts(
        marts.read(WEATHER_ALERTS), marts.hourly_risk(), marts.air
    )


def alert_coverage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous periods during which each city had at least one active alert."""
    return alerts.get_alert_coverage_periods(
        read_table(spark, data_dir, WEATHER_ALERTS)
    )


def shared_alert_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into zones connected by shared alerts."""
    updates, cities = (
        read_table(spark, data_dir, table) for table in (ALERT_UPDATES, CITIES)
    )
    return alerts.shared_alert_zones(updates, cities)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast mart's three baselines for each city."""
    marts = LiveMarts.of(spark, data_dir)
    return filter_known_cities(
        forecasts.backtest_baselines(marts.aqi_baselines()), marts.cities
    )


def aqi_forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 24 hours past each city's last reading using the moving-average baseline."""
    return forecasts.forecast_recursive_baseline(LiveMarts.of(spark, data_dir).air)


def aqi_smoothed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's exponential smoothing MAE and next forecast for three smoothing weights."""
    return forecasts.forecast_exponential_smoothing(LiveMarts.of(spark, data_dir).air)


def risk_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city-hours that pending updates would insert or move to another risk label."""
    marts = LiveMarts.of(spark, data_dir)
    updates = marts.read(AIR_QUALITY_UPDATES), marts.read(WEATHER_UPDATES)
    return what_if.risk_label_changes(marts.air, marts.weather, marts.cities, *updates)


def heat_threshold_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city-hours whose score changes if the heat threshold is 35 degrees Celsius instead of 95."""
    return what_if.rescore_with_heat_threshold(
        LiveMarts.of(spark, data_dir).hourly_risk()
    )
