"""Reports on the alert mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, format_string, lit, when

from hazeline.functions.bands import severity_rank
from hazeline.functions.times import display_time
from hazeline.operators.ranking import first_n_per_key, with_global_row_number


def alert_ranking(city_alerts: DataFrame) -> DataFrame:
    """Rank all cities by active alert count, then by highest alert severity."""
    report_df = city_alerts.drop("latest_alert_severity", "modeled_at")
    return with_global_row_number(report_df, _alert_sort_order()).select(
        "position", *report_df.columns
    )


def alerted_cities(city_alerts: DataFrame) -> DataFrame:
    """Return the cities under an active alert, in ranking order, with the latest alert and its expiry."""
    return (
        city_alerts.filter("has_active_alert")
        .select(
            "city_id",
            "city_name",
            "state_region",
            "active_alert_count",
            "highest_alert_severity",
            "latest_alert_event",
            "latest_alert_headline",
            display_time("latest_alert_expires_at").alias("latest_alert_expires_mt"),
        )
        .orderBy(*_alert_sort_order())
    )


def city_alert_context(city_alerts: DataFrame) -> DataFrame:
    """Return the alert panel for each city name. If cities share a name, use the highest in the alert ranking."""
    message = format_string(
        "%s: %s (expires %s)",
        coalesce("latest_alert_event", lit("None")),
        coalesce("latest_alert_headline", lit("None")),
        coalesce(display_time("latest_alert_expires_at"), lit("Not provided")),
    )
    return first_n_per_key(city_alerts, ["city_name"], _alert_sort_order()).select(
        "city_name",
        "city_id",
        "active_alert_count",
        "highest_alert_severity",
        when(col("has_active_alert"), message).alias("alert_message"),
    )


def _alert_sort_order() -> list[Column | str]:
    severity = severity_rank(col("highest_alert_severity"))
    return [desc("active_alert_count"), severity.desc(), "city_name", "city_id"]
