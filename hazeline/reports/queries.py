"""Named reports, computed directly from the base tables in a folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.defaults import FEATURED_CITY, STORED_AS_OF
from hazeline.marts.build import write_marts
from hazeline.marts.live import LiveMarts
from hazeline.reports import alerts, overview, publish, risk
from hazeline.sources.warehouse import Warehouse


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by environmental risk at their latest reading, highest first."""
    return risk.risk_ranking(LiveMarts.of(spark, data_dir).latest_risk())


def risk_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's ascending and descending rank by latest risk, and the sort order of its risk label."""
    return risk.risk_order(LiveMarts.of(spark, data_dir).latest_risk())


def hourly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly risk history of all cities, oldest first."""
    return risk.hourly_history(LiveMarts.of(spark, data_dir).hourly_risk())


def city_history(
    spark: SparkSession, data_dir: str, city_name: str = FEATURED_CITY
) -> DataFrame:
    """Return the hourly risk history of the cities named ``city_name``, oldest first."""
    return risk.city_history(
        LiveMarts.of(spark, data_dir).for_name(city_name).hourly_risk(), city_name
    )


def forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every baseline forecast with the actual AQI, oldest first."""
    return risk.forecast_history(LiveMarts.of(spark, data_dir).forecast())


def city_forecast(
    spark: SparkSession, data_dir: str, city_name: str = FEATURED_CITY
) -> DataFrame:
    """Return the baseline forecasts for the cities named ``city_name``, newest first."""
    return risk.city_forecast(
        LiveMarts.of(spark, data_dir).for_name(city_name).forecast(), city_name
    )


def scored_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading that has a z-score, newest first."""
    return risk.scored_anomalies(LiveMarts.of(spark, data_dir).anomalies())


def flagged_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings flagged as AQI anomalies, newest first."""
    return risk.flagged_anomalies(
        LiveMarts.of(spark, data_dir).anomalies(col("is_aqi_anomaly"))
    )


def sample_anomaly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter chart data: every anomaly and a deterministic 1% sample of the other scored readings."""
    return risk.anomaly_chart_sample(
        LiveMarts.of(spark, data_dir).anomalies(risk.is_in_chart_sample())
    )


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's hourly metrics in long format, for the pollutant, weather and forecast line charts."""
    marts = LiveMarts.of(spark, data_dir)
    return risk.metric_series(
        marts.hourly_risk(), marts.with_city(marts.aqi_baselines())
    )


def city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted city names available on the explorer and forecast pages."""
    marts = LiveMarts.of(spark, data_dir)
    return risk.city_names(marts.air, marts.cities)


def alert_ranking(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Rank all cities by the number and severity of their active alerts."""
    return alerts.alert_ranking(LiveMarts.of(spark, data_dir).city_alerts(as_of))


def alerted_cities(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Return the cities under an active alert, with the latest alert and its expiry."""
    return alerts.alerted_cities(LiveMarts.of(spark, data_dir).city_alerts(as_of))


def city_alert_context(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Return the alert panel for every city name: alert count, highest severity and a warning message."""
    return alerts.city_alert_context(LiveMarts.of(spark, data_dir).city_alerts(as_of))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data-quality summary with titles and timestamps formatted for display."""
    return overview.quality_report(LiveMarts.of(spark, data_dir).quality_summary())


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of cities tracked, the highest AQI and risk score, and the last refresh time."""
    return overview.overview_kpis(LiveMarts.of(spark, data_dir).latest_risk())


def alert_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Count the active alerts and the cities with at least one."""
    return overview.alert_kpis(LiveMarts.of(spark, data_dir).city_alerts(as_of))


def anomaly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored readings and the anomalies among them."""
    marts = LiveMarts.of(spark, data_dir)
    return overview.anomaly_kpis(marts.with_city(marts.aqi_scores()))


def forecast_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of baseline forecasts and their mean absolute error."""
    marts = LiveMarts.of(spark, data_dir)
    return overview.forecast_kpis(marts.with_city(marts.aqi_baselines()))


def publish_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Build the marts, publish the six report tables alongside them and return the ten headline KPIs."""
    warehouse = Warehouse.branch(spark, data_dir)
    write_marts(warehouse, as_of, [mart for _, mart in publish.REPORTS.values()])
    return publish.publish_dashboard(warehouse, f"{warehouse.root}/dashboard")
