"""Dashboard KPIs, one row per topic, and the data-quality report."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
)

from hazeline.functions.times import display_time
from hazeline.marts.volume import PROFILED_TABLE_NAMES


def overview_kpis(latest_risk: DataFrame) -> DataFrame:
    """Return the count of distinct city names, the highest AQI and risk score, and the last refresh time."""
    return latest_risk.agg(
        count_distinct("city_name").alias("cities_tracked"),
        F.max("us_aqi").cast("bigint").alias("highest_aqi"),
        bround(F.max("environmental_risk_score"), 1)
        .cast("double")
        .alias("highest_risk_score"),
        display_time(F.max("latest_ingested_at")).alias("latest_refresh"),
    )


def alert_kpis(city_alerts: DataFrame) -> DataFrame:
    """Count the active alerts and the cities with at least one."""
    return city_alerts.agg(
        coalesce(F.sum("active_alert_count"), lit(0)).alias("active_alerts"),
        count_if("has_active_alert").alias("cities_with_alerts"),
    )


def anomaly_kpis(anomalies: DataFrame) -> DataFrame:
    """Count the readings with a z-score and the anomalies among them."""
    return anomalies.agg(
        count("aqi_z_score").alias("scored_rows"),
        count_if("is_aqi_anomaly").alias("anomaly_rows"),
    )


def forecast_kpis(forecast: DataFrame) -> DataFrame:
    """Return the forecast count and mean absolute error across all cities."""
    # The inner rounding removes floating-point summation error, which could otherwise round a tie either way.
    mean_error = bround(F.round(avg("forecast_absolute_error"), 10), 2)
    return forecast.agg(
        count("forecast_aqi_baseline").alias("forecasted_rows"),
        mean_error.alias("avg_absolute_error"),
    )


def headline_kpis(
    latest_risk: DataFrame,
    city_alerts: DataFrame,
    anomalies: DataFrame,
    forecast: DataFrame,
) -> DataFrame:
    """Return all ten headline KPIs in one row."""
    kpi_dfs = [
        overview_kpis(latest_risk),
        alert_kpis(city_alerts),
        anomaly_kpis(anomalies),
        forecast_kpis(forecast),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), kpi_dfs
    )
    return combined.selectExpr(
        *[f"max({column}) AS {column}" for column in combined.columns]
    )


def quality_report(summary: DataFrame) -> DataFrame:
    """Return the monitoring mart sorted by table name, with titles and timestamps formatted for display."""
    return summary.select(
        array_position(lit(sorted(PROFILED_TABLE_NAMES)), col("table_name")).alias(
            "position"
        ),
        "table_name",
        expr("initcap(replace(replace(table_name, '_', ' '), '.', ' / '))").alias(
            "table_title"
        ),
        "row_count",
        display_time("earliest_observation_time").alias("earliest_observation_mt"),
        display_time("latest_observation_time").alias("latest_observation_mt"),
        display_time("latest_ingested_at").alias("latest_ingested_mt"),
        "missing_observation_time_count",
    ).orderBy("position")
