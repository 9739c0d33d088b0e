"""Turning JSON bodies into typed rows. A null or malformed body gives no rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrays_zip, col, expr, posexplode

from hazeline.functions import bodies
from hazeline.functions.times import wall_clock
from hazeline.sources.feeds import Feed


def flatten_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Flatten one feed's responses, preserving their other columns. The bodies must be well-formed JSON."""
    body = col("response_json")
    return (
        _hours(responses, body, feed)
        if feed.is_hourly
        else _flatten_alerts(responses, body)
    )


def flatten_hourly(responses: DataFrame, feed: Feed) -> DataFrame:
    """Replace ``response_json`` with one row per timestamp, holding its ``position``, time and measures.

    Measures are aligned by array index. They are null if an array is missing or too short, and elements past
    the last timestamp are ignored. Numbers are rounded half away from zero to the measure's scale.
    Non-numeric values and unparseable timestamps become null.
    """
    return _hours(responses, bodies.valid_json_or_null(col("response_json")), feed)


def flatten_alerts(responses: DataFrame) -> DataFrame:
    """Return one row per alert feature that has an ID, with its ``position`` among all features in the body."""
    return _flatten_alerts(responses, bodies.valid_json_or_null(col("response_json")))


def _hours(responses: DataFrame, body: Column, feed: Feed) -> DataFrame:
    def cast_measure(name: str, sql_type: str) -> Column:
        rounded = f"try_cast(hour.{name} AS {'decimal(10,0)' if sql_type == 'int' else sql_type})"
        return expr(f"try_cast({rounded} AS {sql_type}) AS {name}")

    passthrough_columns = [
        column for column in responses.columns if column != "response_json"
    ]
    parsed = responses.select(
        *passthrough_columns,
        bodies.parse_hourly_arrays(body, feed.measures).alias("hourly"),
    )

    arrays = [
        expr(f"coalesce(hourly.{name}, array()) AS {name}")
        for name in ("time", *feed.measures)
    ]
    hours = F.slice(arrays_zip(*arrays), 1, array_size("hourly.time"))
    return parsed.select(
        *passthrough_columns, posexplode(hours).alias("position", "hour")
    ).select(
        *passthrough_columns,
        "position",
        wall_clock("hour.time").alias("observation_time"),
        *[cast_measure(name, sql_type) for name, sql_type in feed.measures.items()],
    )


def _flatten_alerts(responses: DataFrame, body: Column) -> DataFrame:
    exploded_alerts = posexplode(bodies.parse_alert_properties(body)).alias(
        "position", "alert"
    )
    alerts_with_id = responses.select("*", exploded_alerts).filter(
        col("alert.id") != ""
    )
    passthrough_fields = (
        "event",
        "headline",
        "severity",
        "urgency",
        "certainty",
        "status",
        "instruction",
    )
    return alerts_with_id.select(
        *responses.columns,
        "position",
        col("alert.id").alias("alert_id"),
        *[f"alert.{name}" for name in passthrough_fields],
        col("alert.areaDesc").alias("area_desc"),
        wall_clock("alert.effective").alias("effective_at"),
        wall_clock("alert.expires").alias("expires_at"),
        bodies.has_unreadable_time(col("alert")).alias("has_unreadable_time"),
    )
