"""Named queries for the analytics layer. Each mart is written to a new warehouse, then read back and returned."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.defaults import STORED_AS_OF
from hazeline.marts import alerts, build, risk, tables
from hazeline.marts.live import LiveMarts
from hazeline.sources.tables import WEATHER_ALERTS
from hazeline.sources.warehouse import Warehouse, read_table


def stg_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of all cities, including inactive ones."""
    return LiveMarts.of(spark, data_dir).cities


def stg_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of hourly weather readings with a non-null observation time."""
    return LiveMarts.of(spark, data_dir).weather


def stg_air_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of hourly air-quality readings with a non-null observation time."""
    return LiveMarts.of(spark, data_dir).air


def active_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Return the alerts active at ``as_of``, each with its severity rank."""
    return alerts.active_alerts(read_table(spark, data_dir, WEATHER_ALERTS), as_of)


def city_hourly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly air-quality reading with its city, weather, AQI category, risk score and risk label."""
    df = LiveMarts.of(spark, data_dir).hourly_risk()
    return Warehouse.branch(spark, data_dir).replace(tables.HOURLY_RISK, df)


def latest_city_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest scored reading with a non-null AQI."""
    df = LiveMarts.of(spark, data_dir).latest_risk()
    return Warehouse.branch(spark, data_dir).replace(tables.LATEST_RISK, df)


def aqi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each AQI reading against the city's previous 24 readings and flag upward spikes."""
    df = LiveMarts.of(spark, data_dir).anomalies()
    return Warehouse.branch(spark, data_dir).replace(tables.ANOMALIES, df)


def aqi_forecast_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a moving-average forecast for each AQI reading, with its error and category."""
    df = LiveMarts.of(spark, data_dir).forecast()
    return Warehouse.branch(spark, data_dir).replace(tables.FORECAST, df)


def city_weather_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Return each city's active alert count, highest severity and latest active alert."""
    df = LiveMarts.of(spark, data_dir).city_alerts(as_of)
    return Warehouse.branch(spark, data_dir).replace(tables.CITY_ALERTS, df)


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the volume, time range and freshness of the two hourly tables and the risk mart."""
    df = LiveMarts.of(spark, data_dir).quality_summary()
    return Warehouse.branch(spark, data_dir).replace(tables.QUALITY_SUMMARY, df)


def bi_city_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BI export of each city's location and latest risk."""
    df = risk.bi_city_risk_summary(LiveMarts.of(spark, data_dir).latest_risk())
    return Warehouse.branch(spark, data_dir).replace(tables.BI_SUMMARY, df)


def bi_hourly_city_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BI export of hourly pollutants, weather and risk, with calendar date and hour."""
    df = risk.bi_hourly_city_trends(LiveMarts.of(spark, data_dir).hourly_risk())
    return Warehouse.branch(spark, data_dir).replace(tables.BI_TRENDS, df)


def build_marts(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Build all views and marts, register them with Spark SQL and return a summary of each model."""
    return build.describe_models(
        build.build_marts(Warehouse.branch(spark, data_dir), as_of)
    )
