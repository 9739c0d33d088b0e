"""The hourly risk mart, each city's latest risk, and their exports for BI tools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, greatest, hour, lit, to_date

from hazeline.functions.bands import aqi_category, risk_label
from hazeline.functions.scoring import fahrenheit, risk_score
from hazeline.marts.tables import BI_SUMMARY, BI_TRENDS, HOURLY_RISK
from hazeline.operators.lookup import fits_broadcast, skew_safe_join
from hazeline.operators.ranking import last_n_per_key
from hazeline.sources.folders import ScratchSpace
from hazeline.sources.lanes import SHUFFLE_BUCKET_COLUMN, Lanes
from hazeline.sources.tables import HOUR_KEY, WEATHER_MEASURES


def drop_null_observation_times(hourly_df: DataFrame) -> DataFrame:
    """Drop rows with a null observation time, the only staging rule for hourly tables."""
    return hourly_df.filter("observation_time IS NOT NULL")


def readings(hourly_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null AQI. Only these count toward a city's time series."""
    return hourly_df.filter("us_aqi IS NOT NULL")


def get_latest_readings(hourly_df: DataFrame, n: int = 1) -> DataFrame:
    """Return each city's latest ``n`` rows with a non-null AQI, including forecast hours."""
    return last_n_per_key(readings(hourly_df), ["city_id"], ["observation_time"], n)


def filter_known_cities(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Keep the rows of registered cities. Apply after aggregation, when the join key is no longer skewed."""
    return df.join(cities.select("city_id"), "city_id")


def with_city(
    hourly_df: DataFrame, cities: DataFrame, outline: DataFrame | None = None
) -> DataFrame:
    """Inner join hourly rows to their city's columns, spreading skewed cities across tasks."""
    return skew_safe_join(
        hourly_df, cities, "city_id", ["observation_time"], "inner", outline
    )


def prefilter_weather(
    selected_df: DataFrame, weather: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize a sparse selection of hours in shared storage, and return it with the weather rows it can match.

    If Spark estimates that the selection's keys fit in a broadcast, the weather is filtered to those city hours.
    Otherwise it is filtered to the selected epoch hours, whose number is bounded by the date range. Either filter
    runs before any shuffle.
    """
    selected_df = ScratchSpace(selected_df.sparkSession).save(selected_df)
    if fits_broadcast(keys_df := selected_df.select(*HOUR_KEY)):
        return selected_df, weather.join(keys_df, list(HOUR_KEY), "left_semi")
    epoch_hour = "unix_date(date(observation_time)) * 24 + hour(observation_time)"
    time_stats_df = selected_df.selectExpr(
        f"collect_set({epoch_hour})",
        "string(min(observation_time))",
        "string(max(observation_time))",
    )
    hours, min_time, max_time = time_stats_df.first()
    in_time_range = col("observation_time").between(
        *(lit(time).cast("timestamp_ntz") for time in (min_time, max_time))
    )
    return selected_df, weather.filter(
        in_time_range
        & expr(f"{epoch_hour} IN ({', '.join(map(str, hours)) or 'NULL'})")
    )


def with_weather(air: DataFrame, weather: DataFrame, how: str = "left") -> DataFrame:
    """Add the weather measures of the same city and hour, and ``weather_ingested_at``.

    Both sides grow with the data and compress too well for file sizes to be a reliable estimate, so the join
    is never a broadcast. The join key is unique on both sides, so it cannot be skewed. Bucketed inputs are
    joined within their shuffle buckets.
    """
    join_keys = (
        [SHUFFLE_BUCKET_COLUMN, *HOUR_KEY]
        if SHUFFLE_BUCKET_COLUMN in weather.columns
        else list(HOUR_KEY)
    )
    measures_df = weather.selectExpr(
        *join_keys, *WEATHER_MEASURES, "ingested_at AS weather_ingested_at"
    )
    return air.join(measures_df.hint("merge"), join_keys, how)


def city_hourly_risk(
    air: DataFrame, weather: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return every air-quality hour of a known city with its weather, AQI category, risk score and label."""
    return with_city(scored_hours(air, weather), cities, air).selectExpr(
        *HOURLY_RISK.columns
    )


def hourly_risk_by_week(
    air: DataFrame, weather: DataFrame, cities: DataFrame
) -> DataFrame:
    """Compute ``city_hourly_risk`` clustered by week. Write the result inside a ``joining_in_lanes`` block.

    Only the narrow raw rows are shuffled, once. If ``cities`` is too large to broadcast, each city is
    replicated to the shuffle buckets that contain its hourly rows.
    """
    buckets = Lanes.measure(air, weather)
    scored_df = scored_hours(buckets.deal(air), buckets.deal(weather))
    if fits_broadcast(cities):
        return scored_df.join(broadcast(cities), "city_id").selectExpr(
            *HOURLY_RISK.columns
        )
    bucketed_cities = (
        buckets.mark(air)
        .select(SHUFFLE_BUCKET_COLUMN, "city_id")
        .distinct()
        .join(cities.hint("merge"), "city_id")
    )
    return scored_df.join(
        bucketed_cities.repartition(SHUFFLE_BUCKET_COLUMN).hint("merge"),
        [SHUFFLE_BUCKET_COLUMN, "city_id"],
    ).selectExpr(*HOURLY_RISK.columns)


def scored_hours(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the risk mart's columns, except the city attributes, preserving any other columns of ``air``."""
    scored_df = with_weather(air, weather).withColumns(
        {
            "latest_ingested_at": greatest("ingested_at", "weather_ingested_at"),
            "aqi_category": aqi_category(col("us_aqi")),
            "environmental_risk_score": risk_score(),
            "apparent_temperature_c": col("apparent_temperature"),
            "apparent_temperature_f": fahrenheit(col("apparent_temperature")),
        }
    )
    return scored_df.withColumn(
        "risk_label", risk_label(col("environmental_risk_score"))
    )


def latest_city_risk(risk: DataFrame) -> DataFrame:
    """Return each city's latest scored hour with a non-null AQI; cities without one are omitted."""
    return with_first_rank(get_latest_readings(risk))


def with_first_rank(latest_df: DataFrame) -> DataFrame:
    """Add the recency rank ``rn = 1`` to a DataFrame with one scored hour per city."""
    return latest_df.withColumn("rn", lit(1).cast("bigint"))


def bi_city_risk_summary(latest_df: DataFrame) -> DataFrame:
    """Return each city's location and latest risk."""
    renamed_df = latest_df.withColumnRenamed(
        "observation_time", "latest_observation_time"
    )
    return renamed_df.selectExpr(*BI_SUMMARY.columns)


def bi_hourly_city_trends(risk: DataFrame) -> DataFrame:
    """Return hourly pollutants, weather and risk, with the local date and hour to group by."""
    time_cols = {
        "observation_date": to_date("observation_time"),
        "observation_hour": hour("observation_time"),
    }
    return (
        drop_null_observation_times(risk)
        .withColumns(time_cols)
        .selectExpr(*BI_TRENDS.columns)
    )
