"""Reports on risk, anomalies and forecasts."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from hazeline.functions.bands import risk_label_order
from hazeline.functions.times import display_time
from hazeline.marts.risk import drop_null_observation_times
from hazeline.marts.tables import CITY_COLUMNS
from hazeline.operators.ranking import with_global_row_number

_READING_COLUMNS = (*CITY_COLUMNS, "observation_time")
_POLLUTANT_COLUMNS = ("pm2_5", "pm10", "ozone")
_RISK_COLUMNS = ("environmental_risk_score", "risk_label")
_FORECAST_COLUMNS = (
    "forecast_aqi_baseline",
    "forecast_absolute_error",
    "forecast_aqi_category",
)
_WEATHER_COLUMNS = (
    "apparent_temperature_c",
    "apparent_temperature_f",
    "wind_speed_10m",
    "uv_index",
)
_SCORED_HOUR_COLUMNS = (
    *_READING_COLUMNS,
    "us_aqi",
    *_POLLUTANT_COLUMNS,
    *_WEATHER_COLUMNS,
    *_RISK_COLUMNS,
    "aqi_category",
)
_TIE_BREAK_COLUMNS = ("city_name", "city_id")

# The metrics plotted in each chart.
RISK_CHARTS = {
    "pollutants": _POLLUTANT_COLUMNS,
    "weather": ("apparent_temperature_f", "wind_speed_10m", "uv_index"),
}
FORECAST_CHARTS = {"forecast": ("us_aqi", "forecast_aqi_baseline")}
CHART_DOWNSAMPLE_FACTOR = 100


def risk_ranking(latest: DataFrame) -> DataFrame:
    """Rank all cities by the risk score of their latest reading, highest first."""
    scored_df = latest.select(*_SCORED_HOUR_COLUMNS, "latest_ingested_at")
    ranked_df = _with_display_time(
        with_global_row_number(
            scored_df, [desc("environmental_risk_score"), *_TIE_BREAK_COLUMNS]
        )
    )
    return ranked_df.select(
        "position", *_SCORED_HOUR_COLUMNS, "observation_time_mt", "latest_ingested_at"
    )


def risk_order(latest: DataFrame) -> DataFrame:
    """Return each city's descending and ascending rank by latest risk, and the sort order of its label."""
    detail_columns = ("us_aqi", "aqi_category", "pm2_5", "ozone")
    cities_df = latest.select("city_id", "city_name", *_RISK_COLUMNS, *detail_columns)
    for rank_column, direction in (("highest_first", desc), ("lowest_first", asc)):
        cities_df = with_global_row_number(
            cities_df,
            [direction("environmental_risk_score"), *_TIE_BREAK_COLUMNS],
            rank_column,
        )
    label_order = risk_label_order(col("risk_label")).alias("label_order")
    return cities_df.select(
        "city_id",
        "city_name",
        *_RISK_COLUMNS,
        label_order,
        "highest_first",
        "lowest_first",
        *detail_columns,
    )


def hourly_history(risk: DataFrame) -> DataFrame:
    """Return the scored hourly readings for all cities, oldest first."""
    return (
        drop_null_observation_times(risk)
        .select(*_SCORED_HOUR_COLUMNS)
        .orderBy(_time_sort_order(asc))
    )


def city_history(risk: DataFrame, city_name: str) -> DataFrame:
    """Return the scored hourly readings for all cities with exactly this name, oldest first."""
    return hourly_history(risk.filter(col("city_name") == city_name))


def forecast_history(forecast: DataFrame) -> DataFrame:
    """Return every forecast with the actual AQI, oldest first."""
    columns = (
        *_READING_COLUMNS,
        "us_aqi",
        *_FORECAST_COLUMNS,
        *_POLLUTANT_COLUMNS,
        *_RISK_COLUMNS,
    )
    return (
        _drop_null_forecasts(forecast).select(*columns).orderBy(_time_sort_order(asc))
    )


def city_forecast(forecast: DataFrame, city_name: str) -> DataFrame:
    """Return the forecasts for all cities with exactly this name, newest first."""
    metric_columns = ("us_aqi", *_FORECAST_COLUMNS, *_RISK_COLUMNS)
    city_df = (
        _drop_null_forecasts(forecast)
        .filter(col("city_name") == city_name)
        .select(*_READING_COLUMNS, *metric_columns)
    )
    ranked_df = _with_display_time(
        with_global_row_number(city_df, _time_sort_order(desc))
    )
    return ranked_df.select(
        "position", *_READING_COLUMNS, "observation_time_mt", *metric_columns
    )


def scored_anomalies(anomalies: DataFrame) -> DataFrame:
    """Return every reading that has a z-score, flagged or not, newest first."""
    return anomalies.filter("aqi_z_score IS NOT NULL").orderBy(_time_sort_order(desc))


def flagged_anomalies(anomalies: DataFrame) -> DataFrame:
    """Return the readings flagged as AQI anomalies, newest first."""
    flagged_df = _with_display_time(anomalies.filter("is_aqi_anomaly"))
    metric_columns = (
        "us_aqi",
        "rolling_avg_aqi_24h",
        "aqi_z_score",
        *_RISK_COLUMNS,
        *_POLLUTANT_COLUMNS,
    )
    return flagged_df.select(
        *_READING_COLUMNS, "observation_time_mt", *metric_columns
    ).orderBy(_time_sort_order(desc))


def is_in_chart_sample(downsample_factor: int = CHART_DOWNSAMPLE_FACTOR) -> Column:
    """Return a predicate that keeps all anomalies and one in ``downsample_factor`` other scored readings.

    Sampling hashes the reading's key, so it is deterministic regardless of row order or partitioning.
    """
    is_sampled = (
        xxhash64("city_id", "observation_time")
        < -(2**63) + (2**64 - 1) // downsample_factor
    )
    return isnotnull("aqi_z_score") & (is_sampled | col("is_aqi_anomaly"))


def anomaly_chart_sample(
    anomalies: DataFrame, downsample_factor: int = CHART_DOWNSAMPLE_FACTOR
) -> DataFrame:
    """Sample readings for the anomaly chart, with weights that correct for the downsampling."""
    return anomalies.filter(is_in_chart_sample(downsample_factor)).select(
        "city_id",
        "city_name",
        "observation_time",
        "us_aqi",
        "aqi_z_score",
        "environmental_risk_score",
        "is_aqi_anomaly",
        when(col("is_aqi_anomaly"), 1)
        .otherwise(downsample_factor)
        .alias("sample_weight"),
    )


def metric_series(risk: DataFrame, forecast: DataFrame) -> DataFrame:
    """Return one row per city, hour and metric of the pollutant, weather and forecast charts, keeping nulls."""
    return _unpivot_metrics(risk, RISK_CHARTS).unionByName(
        _unpivot_metrics(_drop_null_forecasts(forecast), FORECAST_CHARTS)
    )


def city_names(air_quality_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """List sorted city names: ``explorer`` for those with hourly data, ``forecast`` for those with a forecast."""
    city_counts_df = (
        air_quality_df.groupBy("city_id")
        .agg(count("us_aqi").alias("readings"))
        .join(cities_df, "city_id")
    )
    name_counts_df = city_counts_df.groupBy("city_name").agg(
        F.max("readings").alias("readings")
    )
    list_names = when(col("readings") >= 2, lit(["explorer", "forecast"])).otherwise(
        lit(["explorer"])
    )
    entries_df = name_counts_df.select(
        explode(list_names).alias("list_name"), "city_name"
    )

    # Number both lists in one pass, then offset the second so that it starts at 1.
    numbered_df = with_global_row_number(entries_df, ["list_name", "city_name"])
    is_first_list = col("list_name") == "explorer"
    offset = when(is_first_list, 0).otherwise(numbered_df.filter(is_first_list).count())
    return numbered_df.withColumn("position", col("position") - offset)


def _time_sort_order(direction: Callable[[str], Column]) -> list[Column]:
    """Return time sort keys with the city as tiebreaker, so one hour's rows can be spread across tasks."""
    return [direction("observation_time"), asc("city_id")]


def _drop_null_forecasts(forecast: DataFrame) -> DataFrame:
    return forecast.filter("forecast_aqi_baseline IS NOT NULL")


def _with_display_time(df: DataFrame) -> DataFrame:
    return df.withColumn("observation_time_mt", display_time("observation_time"))


def _unpivot_metrics(
    hourly_df: DataFrame, charts: Mapping[str, Sequence[str]]
) -> DataFrame:
    stack_rows = [
        f"'{chart}', '{metric}', double({metric})"
        for chart, metrics in charts.items()
        for metric in metrics
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (chart, metric, metric_value)"
    return hourly_df.selectExpr("city_id", "city_name", "observation_time", stack_expr)
