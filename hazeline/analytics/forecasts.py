"""AQI forecasting: baseline backtests, recursive multi-step forecasts and exponential smoothing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    expr,
    inline,
    least,
    lit,
    make_dt_interval,
    max_by,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
)

from hazeline.functions.bands import aqi_category
from hazeline.marts.risk import get_latest_readings, readings
from hazeline.marts.rolling import SHORT_AVERAGE
from hazeline.operators.series import Series, profile_city_series

# Maps each baseline method to its prediction column in the forecast mart.
BASELINES = {
    "avg_6": "rolling_avg_aqi_6h",
    "avg_12": "rolling_avg_aqi_12h",
    "previous": "previous_aqi",
}

_AQI_IN_TIME_ORDER = (
    "sort_array(collect_list(struct(observation_time, double(us_aqi) AS aqi))).aqi"
)


def backtest_baselines(forecast: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and the number of correct AQI category predictions per city and baseline."""
    actual = col("us_aqi").cast("double")
    actual_category = aqi_category(actual)
    metrics = []
    for method, column in BASELINES.items():
        predicted = col(column).cast("double")
        error = predicted - actual
        metrics.append(
            struct(
                lit(method).alias("method"),
                F.count("*").alias("forecast_count"),
                avg(F.abs(error)).alias("mae"),
                sqrt(avg(error * error)).alias("rmse"),
                count_if(aqi_category(predicted) == actual_category).alias(
                    "category_hits"
                ),
            )
        )
    return (
        forecast.filter("forecast_aqi_baseline IS NOT NULL")
        .groupBy("city_id")
        .agg(inline(array(*metrics)))
    )


def forecast_recursive_baseline(
    air: DataFrame, horizon: int = 24, window_size: int = SHORT_AVERAGE
) -> DataFrame:
    """Forecast ``horizon`` hours past each city's last reading using a recursive moving average."""
    recent_readings = (
        get_latest_readings(air, window_size)
        .groupBy("city_id")
        .agg(
            F.max("observation_time").alias("last_time"),
            expr(_AQI_IN_TIME_ORDER).alias("tail"),
        )
    )

    def append_forecast(series: Column, _: Column) -> Column:
        """Append the trailing mean, computed from offsets to the latest value so a constant series cannot drift."""
        count = least(size(series), lit(window_size))
        latest = element_at(series, -1)
        offset_sum = aggregate(
            F.slice(series, -count, count),
            lit(0.0),
            lambda acc, aqi: acc + (aqi - latest),
        )
        return array_append(series, latest + offset_sum / count)

    extended = aggregate(sequence(lit(1), lit(horizon)), col("tail"), append_forecast)
    hours_ahead = col("index") + 1
    return recent_readings.select(
        "*", posexplode(F.slice(extended, -horizon, horizon)).alias("index", "aqi")
    ).select(
        "city_id",
        hours_ahead.alias("hours_ahead"),
        (col("last_time") + make_dt_interval(hours=hours_ahead)).alias("forecast_time"),
        col("aqi").alias("forecast_aqi"),
    )


def forecast_exponential_smoothing(
    air: DataFrame, weight_percents: Sequence[int] = (20, 50, 80)
) -> DataFrame:
    """Apply exponential smoothing to each city's full history and return the MAE and next forecast per weight.

    Smoothing is sequential, so it folds over an array of readings. Long series are split into chunks first to
    bound the array size. The level is initialized to the first reading, so that reading's error is 0.
    """
    series = profile_city_series(air)
    chunks = (
        series.in_pieces(readings(air))
        .groupBy(*series.piece_keys)
        .agg(
            expr(_AQI_IN_TIME_ORDER).alias("aqis"),
            F.max("observation_time").alias("last_time"),
        )
        .withColumn("weight_percent", explode(lit(list(weight_percents))))
        .selectExpr("*", "weight_percent / 100D AS w", "aqis[0] AS start")
    )
    if series.is_cut:
        initial_levels = _compute_initial_levels(chunks, series)
        chunks = chunks.drop("start").join(
            initial_levels, [*series.piece_keys, "weight_percent"]
        )

    smoothed = chunks.selectExpr(
        "*",
        """aggregate(
            aqis,
            struct(start AS level, 0D AS error),
            (s, aqi) -> struct(w * aqi + (1 - w) * s.level AS level, s.error + abs(aqi - s.level) AS error)
        ) AS result""",
    )
    forecast_count = F.sum(size("aqis")) - 1
    return smoothed.groupBy("city_id", "weight_percent").agg(
        forecast_count.alias("forecast_count"),
        try_divide(F.sum("result.error"), forecast_count).alias("mae"),
        max_by("result.level", "last_time").alias("next_forecast"),
    )


def _compute_initial_levels(chunks: DataFrame, series: Series) -> DataFrame:
    """Compute the initial smoothing level of each chunk.

    Each chunk applies the affine transform ``kept * level + added`` to its initial level. The two coefficients
    are computed independently per chunk, so only the coefficient pairs are folded sequentially.
    """
    keys = (*series.piece_keys, "weight_percent")
    intercept = "aggregate(aqis, 0D, (level, aqi) -> w * aqi + (1 - w) * level)"
    transforms = chunks.selectExpr(
        *keys,
        f"struct(start, pow(1 - w, size(aqis)) AS kept, {intercept} AS added) AS effect",
    )
    with_preceding = transforms.withColumn(
        "before", collect_list("effect").over(series.earlier_pieces("weight_percent"))
    )
    first_reading = "coalesce(get(before, 0).start, effect.start)"
    initial_level = f"aggregate(before, {first_reading}, (level, piece) -> piece.kept * level + piece.added)"
    return with_preceding.selectExpr(*keys, f"{initial_level} AS start")
