"""Risk trends by time and location: current conditions, daily summaries, regional segments and episodes.

Hourly rows are aggregated before joining to cities, so a city with many rows cannot skew that join.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    get,
    grouping_id,
    isnotnull,
    lag,
    lit,
    nullif,
    struct,
    to_date,
    unix_date,
    when,
)

from hazeline.functions.bands import RISK_LABELS, UNHEALTHY_ABOVE
from hazeline.functions.statistics import window_moments, detect_spike, ticks
from hazeline.functions.times import (
    HOUR_MICROS,
    at,
    epoch_micros,
    local_time,
    whole_minutes_between,
)
from hazeline.marts.risk import (
    city_hourly_risk,
    prefilter_weather,
    get_latest_readings,
    filter_known_cities,
    readings,
    with_city,
)
from hazeline.marts.rolling import ANOMALY_THRESHOLD
from hazeline.operators.ranking import first_n_per_key
from hazeline.operators.series import profile_city_series, with_range_window
from hazeline.sources.tables import HOUR_KEY


def get_current_conditions(
    air: DataFrame,
    weather: DataFrame,
    cities: DataFrame,
    city_alerts: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return each city's risk at its latest reading as of its local time, excluding future forecast rows."""
    local_times = cities.select(
        "city_id", local_time(as_of, col("timezone")).alias("local_time")
    )
    # UTC offsets are under a day, so only rows within a day of ``as_of`` need comparing with the city's local time.
    time = col("observation_time")
    earliest = at(as_of - timedelta(days=1))
    latest = at(as_of + timedelta(days=1))
    candidates = get_latest_readings(air.filter(time < earliest)).union(
        air.filter(time.between(earliest, latest))
    )
    past_readings = (
        with_city(candidates, local_times)
        .filter(time <= col("local_time"))
        .drop("local_time")
    )
    metric_columns = (
        "us_aqi",
        "aqi_category",
        "environmental_risk_score",
        "risk_label",
    )
    current_risk = city_hourly_risk(
        *prefilter_weather(get_latest_readings(past_readings), weather), cities
    ).select(*HOUR_KEY, *metric_columns)
    return (
        city_alerts.join(local_times, "city_id")
        .join(current_risk, "city_id", "left")
        .select(
            "city_id",
            "city_name",
            "local_time",
            "observation_time",
            whole_minutes_between(col("observation_time"), col("local_time")).alias(
                "age_minutes"
            ),
            *metric_columns,
            "active_alert_count",
            "highest_alert_severity",
        )
    )


def daily_city_trends(risk: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate metrics per city and day, with the change in peak AQI from the previous calendar day."""
    daily_metrics = risk.groupBy("city_id", _observation_date()).agg(
        count("*").alias("hour_count"),
        count("us_aqi").alias("aqi_hours"),
        _mean("us_aqi").alias("avg_aqi"),
        F.max("us_aqi").alias("max_aqi"),
        _peak_time(),
        _mean("pm2_5").alias("avg_pm2_5"),
        F.sum("precipitation").cast("decimal(28,4)").alias("total_precipitation"),
        F.max("environmental_risk_score").alias("max_risk_score"),
    )

    def compute_daily_change(window: WindowSpec) -> dict[str, Column]:
        previous_day_max = F.max("max_aqi").over(window.rangeBetween(-1, -1))
        return {
            "max_aqi_change": (col("max_aqi") - previous_day_max).cast("decimal(28,4)")
        }

    return with_range_window(
        filter_known_cities(daily_metrics, cities),
        ["city_id"],
        unix_date("observation_date"),
        1,
        compute_daily_change,
    )


def daily_top_risk_cities(
    risk: DataFrame, cities: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` cities per day, ranked by peak risk score and then by peak AQI."""
    daily_peaks = risk.groupBy(_observation_date(), "city_id").agg(
        F.max("environmental_risk_score").alias("max_risk_score"),
        F.max("us_aqi").alias("max_aqi"),
    )
    order_by = [
        desc("max_risk_score"),
        desc_nulls_last("max_aqi"),
        "city_name",
        "city_id",
    ]
    ranked = first_n_per_key(
        daily_peaks.join(cities, "city_id"),
        ["observation_date"],
        order_by,
        top_n,
        position="position",
    )
    return ranked.select(
        "observation_date",
        "position",
        "city_id",
        "city_name",
        "country",
        "max_risk_score",
        "max_aqi",
    )


def regional_risk_segments(risk: DataFrame, cities: DataFrame) -> DataFrame:
    """Count hours per risk label by region, by country and overall."""
    label_columns = {f"{label.lower()}_hours": label for label in RISK_LABELS}
    per_city = risk.groupBy("city_id").agg(
        *[
            count_if(col("risk_label") == label).alias(name)
            for name, label in label_columns.items()
        ],
        F.sum("environmental_risk_score").alias("score"),
        count("*").alias("hours"),
    )
    # A rollup of empty input has no grand total, so add one all-null row and filter out its subtotals afterwards.
    padded = per_city.join(cities, "city_id").unionByName(
        risk.sparkSession.range(1).select(), allowMissingColumns=True
    )
    segments = padded.rollup("country", "state_region").agg(
        get(lit(["region", "country", "all"]), bit_count(grouping_id())).alias("level"),
        count("city_id").alias("city_count"),
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in label_columns],
        (F.sum("score").cast("double") / F.sum("hours")).alias("avg_risk_score"),
    )
    return segments.filter("city_count > 0 OR level = 'all'").select(
        "level",
        "country",
        "state_region",
        "city_count",
        *label_columns,
        "avg_risk_score",
    )


def unhealthy_air_episodes(
    air: DataFrame, aqi_threshold: int = UNHEALTHY_ABOVE
) -> DataFrame:
    """Find runs of consecutive hours with an AQI above ``aqi_threshold``, with their duration and peak."""
    time = col("observation_time")
    is_unhealthy = col("us_aqi") > aqi_threshold
    series = profile_city_series(air)

    def mark_episode_start(window: WindowSpec) -> dict[str, Column]:
        expected_time = lag(when(is_unhealthy, time + expr("INTERVAL 1 HOUR"))).over(
            window
        )
        return {"opening": when(~time.eqNullSafe(expected_time), time)}

    unhealthy_hours = series.look_back(
        air.select(*HOUR_KEY, "us_aqi"), 1, mark_episode_start
    ).filter(is_unhealthy)
    episode_hours = series.accumulate(unhealthy_hours, F.max, "opening", "last_opening")
    return episode_hours.groupBy(
        "city_id", coalesce("opening", "last_opening").alias("started_at")
    ).agg(
        F.max(time).alias("ended_at"),
        count("*").alias("hour_count"),
        F.max("us_aqi").alias("peak_aqi"),
        _peak_time(),
        _mean("us_aqi").alias("avg_aqi"),
    )


def detect_time_window_anomalies(
    air: DataFrame, lookback_hours: int = 24, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Flag anomalies by z-score against the preceding ``lookback_hours``, using a time-based rather than row-based window."""
    lookback_micros = lookback_hours * HOUR_MICROS
    aqi = col("ticks")

    def compute_rolling_moments(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        expired_window = window.rangeBetween(
            Window.unboundedPreceding, -lookback_micros - 1
        )
        return {"history": window_moments(aqi, preceding_window, expired_window)}

    scaled_readings = readings(air).select(
        *HOUR_KEY, "us_aqi", ticks("us_aqi").alias("ticks")
    )
    score = detect_spike(aqi, col("history"), threshold)
    return with_range_window(
        scaled_readings,
        ["city_id"],
        epoch_micros("observation_time"),
        lookback_micros,
        compute_rolling_moments,
    ).select(
        *HOUR_KEY,
        "us_aqi",
        col("history.n").alias("history_count"),
        score.mean.alias("rolling_avg_aqi"),
        score.deviation.alias("rolling_std_aqi"),
        score.z_score.alias("aqi_z_score"),
        score.is_flagged.alias("is_aqi_anomaly"),
    )


def _observation_date() -> Column:
    return to_date("observation_time").alias("observation_date")


def _mean(measure: str) -> Column:
    return F.sum(measure).cast("double") / nullif(count(measure), lit(0))


def _peak_time() -> Column:
    """Return the earliest observation time with the group's highest AQI."""
    sort_key = when(isnotnull("us_aqi"), struct(-col("us_aqi"), "observation_time"))
    return F.min(sort_key)["observation_time"].alias("peak_time")
