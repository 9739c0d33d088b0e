"""Pollutant statistics by location and time, and their correlation with the weather."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    expr,
    greatest,
    hour,
    least,
    lit,
    stddev_pop,
    to_date,
    try_divide,
    when,
)

from hazeline.marts.risk import with_weather
from hazeline.operators.median import compute_exact_summary

MAIN_POLLUTANTS = ("pm2_5", "pm10", "ozone")
POLLUTANTS = (
    *MAIN_POLLUTANTS,
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
)
WEATHER_FACTORS = (
    "apparent_temperature",
    "wind_speed_10m",
    "relative_humidity_2m",
    "precipitation",
)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}


def compute_hourly_profile(air: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum of each pollutant by country and local hour of day."""
    enriched = air.join(cities, "city_id").withColumn(
        "observation_hour", hour("observation_time")
    )
    unpivoted = enriched.unpivot(
        ["country", "observation_hour"], list(POLLUTANTS), "pollutant", "value"
    )
    summary = compute_exact_summary(
        unpivoted, ["country", "pollutant", "observation_hour"], "value"
    )
    return summary.withColumnsRenamed(
        {
            "count": "reading_count",
            "mean": "avg_value",
            "median": "median_value",
            "max": "max_value",
        }
    )


def compute_daily_percentiles(
    air: DataFrame, cities: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate AQI and main pollutant percentiles by country and day, with relative rank error 1 / ``accuracy``."""
    quantiles = ", ".join(map(str, QUANTILES.values()))
    metrics = [
        f"struct('{name}' AS metric, count({name}) AS reading_count, "
        f"percentile_approx(double({name}), array({quantiles}), {accuracy}) AS estimates)"
        for name in ("us_aqi", *MAIN_POLLUTANTS)
    ]
    daily_groups = air.join(cities, "city_id").groupBy(
        "country", to_date("observation_time").alias("observation_date")
    )
    percentiles = daily_groups.agg(expr(f"inline(array({', '.join(metrics)}))")).filter(
        "reading_count > 0"
    )
    percentile_columns = {
        name: col("estimates")[index] for index, name in enumerate(QUANTILES)
    }
    return percentiles.withColumns(percentile_columns).drop("estimates")


def compute_weather_correlation(
    air: DataFrame,
    weather: DataFrame,
    pollutants: Sequence[str] = MAIN_POLLUTANTS,
    factors: Sequence[str] = WEATHER_FACTORS,
) -> DataFrame:
    """Compute the Pearson correlation between each pollutant and each weather factor per city.

    The result is null if either variable is constant. This is detected by comparing min and max, because a
    variance merged from partial aggregates may not be exactly 0.
    """
    pairs = list(product(pollutants, factors))
    double_columns = [f"double({name}) AS {name}" for name in (*pollutants, *factors)]
    points = ", ".join(
        f"struct({pollutant} AS x, {factor} AS y)" for pollutant, factor in pairs
    )
    hourly_readings = with_weather(air, weather, "inner").selectExpr(
        "city_id", *double_columns
    )
    paired = hourly_readings.selectExpr(
        "city_id", f"posexplode(array({points})) AS (pair, point)"
    ).selectExpr(
        "city_id",
        "pair",
        "nvl2(point.y, point.x, NULL) AS x",
        "nvl2(point.x, point.y, NULL) AS y",
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    clamped = greatest(least(coefficient, lit(1.0)), lit(-1.0))
    pair_names = lit([list(pair) for pair in pairs])[col("pair")]
    return (
        paired.groupBy("city_id", "pair")
        .agg(
            count("x").alias("pair_count"),
            when(both_vary, clamped).alias("correlation"),
        )
        .select(
            "city_id",
            pair_names[0].alias("pollutant"),
            pair_names[1].alias("weather_measure"),
            "pair_count",
            "correlation",
        )
    )
