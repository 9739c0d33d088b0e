"""Alert analytics: conditions during alerts, coverage periods, and zones of cities with shared alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from hazeline.functions.bands import severity_label, severity_rank
from hazeline.marts.alerts import filter_actual_alerts
from hazeline.operators.components import find_connected_components
from hazeline.operators.intervals import aggregate_within_intervals, merge_intervals
from hazeline.operators.lookup import skew_safe_join


def risk_during_alerts(
    alerts: DataFrame, risk: DataFrame, air: DataFrame | None = None
) -> DataFrame:
    """For each actual alert, aggregate the AQI, risk score and wind gusts in its city while it was active.

    If ``risk`` is not materialized, pass its source ``air`` table, which is cheaper to profile.
    """
    alert_columns = ("alert_id", "city_id", "event", "severity")
    hourly_metrics = risk.selectExpr(
        "city_id",
        "observation_time",
        "1 AS hours",
        "int(us_aqi IS NOT NULL) AS readings",
        "us_aqi AS aqi_sum",
        "us_aqi AS max_aqi",
        "environmental_risk_score AS max_risk_score",
        "wind_gusts_10m AS max_wind_gusts",
    )
    max_columns = ("max_aqi", "max_risk_score", "max_wind_gusts")
    aggregations = {
        "hours": F.sum,
        "readings": F.sum,
        "aqi_sum": F.sum,
        **dict.fromkeys(max_columns, F.max),
    }
    intervals = filter_actual_alerts(alerts).select(
        *alert_columns, "effective_at", "expires_at"
    )
    alert_metrics = aggregate_within_intervals(
        intervals,
        "effective_at",
        "expires_at",
        hourly_metrics,
        "observation_time",
        "city_id",
        aggregations,
        outline=air,
    )
    return alert_metrics.select(
        *alert_columns,
        coalesce("hours", lit(0)).alias("hour_count"),
        try_divide(col("aqi_sum").cast("double"), "readings").alias("avg_aqi"),
        *max_columns,
    )


def get_alert_coverage_periods(alerts: DataFrame) -> DataFrame:
    """Merge the intervals of each city's actual alerts into continuous coverage periods."""
    intervals = (
        filter_actual_alerts(alerts)
        .filter("city_id IS NOT NULL AND effective_at < expires_at")
        .selectExpr(
            "city_id",
            "effective_at AS period_start",
            "expires_at AS period_end",
            "1 AS alert_count",
            "severity",
        )
        .withColumn("rank", severity_rank(col("severity")))
    )
    periods = merge_intervals(
        intervals,
        "city_id",
        "period_start",
        "period_end",
        {"alert_count": F.sum, "rank": F.max},
    )
    return periods.withColumn(
        "highest_alert_severity", severity_label(col("rank"))
    ).drop("rank")


def shared_alert_zones(alert_updates: DataFrame, cities: DataFrame) -> DataFrame:
    """Group cities that share alerts into zones (connected components), each identified by its lowest city id.

    Each alert's cities are linked to the one with the lowest id rather than pairwise, so the number of
    edges is linear in the number of cities the alert covers.
    """
    alert_cities = (
        alert_updates.filter("alert_id != ''").select("alert_id", "city_id").distinct()
    )
    alert_cities = skew_safe_join(
        alert_cities, cities.select("city_id"), "city_id", ["alert_id"], "left_semi"
    )
    hubs = alert_cities.groupBy("alert_id").agg(F.min("city_id").alias("hub"))
    components = find_connected_components(
        skew_safe_join(alert_cities, hubs, "alert_id", ["city_id"], "inner").select(
            "city_id", "hub"
        )
    )

    # Attribute each alert to its lowest city id to avoid double counting.
    alert_counts = alert_cities.selectExpr("city_id", "0 AS alerts").union(
        hubs.selectExpr("hub", "1")
    )
    per_city = alert_counts.groupBy("city_id").agg(F.sum("alerts").alias("alerts"))
    members = per_city.join(
        components.toDF("city_id", "root"), "city_id", "left"
    ).select("city_id", "alerts", coalesce("root", "city_id").alias("zone_id"))
    zones = members.groupBy("zone_id").agg(
        count("*").alias("zone_cities"), F.sum("alerts").alias("zone_alerts")
    )
    return skew_safe_join(members, zones, "zone_id", ["city_id"], "inner").select(
        "city_id", *zones.columns
    )
