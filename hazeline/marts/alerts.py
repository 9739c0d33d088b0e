"""Active alert filters and the per-city alert summary mart."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
)

from hazeline.functions.bands import severity_label, severity_rank
from hazeline.functions.times import at, epoch_micros
from hazeline.marts.tables import CITY_ALERTS

_ALERT_DETAIL_COLUMNS = (
    "event",
    "headline",
    "severity",
    "urgency",
    "certainty",
    "expires_at",
)


def filter_actual_alerts(alerts: DataFrame) -> DataFrame:
    """Filter out test and exercise alerts. A null status is treated as ``Actual``."""
    return alerts.filter(coalesce(col("status") == "Actual", lit(True)))


def active_alerts(alerts: DataFrame, as_of: datetime) -> DataFrame:
    """Return actual alerts unexpired at ``as_of``, including those not yet effective, with their severity rank."""
    unexpired = filter_actual_alerts(alerts).filter(
        col("expires_at").isNull() | (col("expires_at") > at(as_of))
    )
    ranked = unexpired.withColumn("severity_rank", severity_rank(col("severity")))
    return ranked.drop("response_json", "source")


def city_weather_alerts(
    cities: DataFrame, alerts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per city with its active alert count, highest severity and latest alert.

    The latest alert is chosen by ``effective_at`` descending (nulls last), then ``ingested_at`` descending
    (nulls first), then ``alert_id`` ascending. All three values come from a single aggregation, which
    partially aggregates each city's alerts before the shuffle.
    """
    latest_first = struct(
        isnull("effective_at"),
        -epoch_micros("effective_at"),
        -epoch_micros("ingested_at"),
        "alert_id",
    )
    alert_details = struct(
        *[
            col(column).alias(f"latest_alert_{column}")
            for column in _ALERT_DETAIL_COLUMNS
        ]
    )
    alerts_by_city = (
        active_alerts(alerts, as_of)
        .groupBy("city_id")
        .agg(
            count("*").alias("alerts"),
            F.max("severity_rank").alias("top_rank"),
            min_by(alert_details, latest_first).alias("newest"),
        )
        .select("city_id", "alerts", "top_rank", "newest.*")
    )
    summary = cities.join(alerts_by_city, "city_id", "left").withColumns(
        {
            "active_alert_count": coalesce("alerts", lit(0)),
            "highest_alert_severity": severity_label(col("top_rank")),
            "has_active_alert": isnotnull("alerts"),
            "modeled_at": at(as_of),
        }
    )
    return summary.selectExpr(*CITY_ALERTS.columns)
