"""One-step-ahead AQI forecasting model.

A ridge regression predicts the change from the previous reading, relative to the city's current level,
so that one model generalizes across clean and polluted cities, including those unseen in training. It is
solved with the normal equations, which takes a single pass over the training data.
"""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl

from hazeline.functions.statistics import rolling_mean, ticks
from hazeline.functions.times import at
from hazeline.learning.features import (
    WEATHER_RANGES,
    clip,
    daily_fourier_terms,
    feature_array,
    build_hourly_inputs,
    vectorise_features,
)
from hazeline.marts.risk import filter_known_cities
from hazeline.marts.rolling import SHORT_AVERAGE
from hazeline.operators.series import profile_city_series
from hazeline.sources.folders import checkpoint_rows
from hazeline.sources.tables import HOUR_KEY

_LAGS = (1, 2, 3, 4, 23, 24, 25)

# Larger relative changes are treated as spikes, which are unpredictable and would distort the fit.
_ORDINARY_STEP = 0.25


def build_forecast_examples(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Build one example with lag and weather features for each reading after a city's first."""

    def build_window_features(window: WindowSpec) -> dict[str, Column]:
        return {
            "forecast_aqi_baseline": rolling_mean(
                ticks("us_aqi"), window.rowsBetween(-SHORT_AVERAGE, -1)
            ),
            **{f"aqi_{lag}": F.lag("aqi", lag).over(window) for lag in _LAGS},
            **{
                f"{name}_change": col(name) - F.lag(name).over(window)
                for name in WEATHER_RANGES
            },
        }

    hourly_df = profile_city_series(air).look_back(
        build_hourly_inputs(air, weather), max(_LAGS), build_window_features
    )
    level = col("level")

    def relative_change(later: str, earlier: str) -> Column:
        return (col(later) - col(earlier)) / level

    def clip_change(change: Column) -> Column:
        return clip(change, -_ORDINARY_STEP, _ORDINARY_STEP)

    lag_changes = [
        relative_change(f"aqi_{lag}", f"aqi_{lag + 1}")
        for lag in _LAGS
        if lag + 1 in _LAGS
    ]
    spikes = [clip(change - _ORDINARY_STEP, 0, 3) for change in lag_changes[:2]]
    features = [
        *map(clip_change, lag_changes),
        *spikes,
        clip_change(relative_change("aqi_1", "forecast_aqi_baseline")),
        *[col(f"{name}_change") for name in WEATHER_RANGES],
        col("precipitation"),
        *daily_fourier_terms(),
    ]
    inputs_df = hourly_df.filter("aqi_1 IS NOT NULL").withColumn(
        "level", F.abs("aqi_1") + 10
    )
    return inputs_df.select(
        *HOUR_KEY,
        "us_aqi",
        "forecast_aqi_baseline",
        "aqi_1",
        "level",
        feature_array(features),
        clip(relative_change("aqi", "aqi_1"), -1, _ORDINARY_STEP).alias("label"),
    )


def learned_forecast(
    air: DataFrame, weather: DataFrame, cities: DataFrame, hold_out_from: datetime
) -> DataFrame:
    """Train on the hours before ``hold_out_from`` and return holdout predictions alongside the baseline.

    If the training set is empty, the prediction falls back to the previous reading.
    """
    examples_df = vectorise_features(
        checkpoint_rows(
            filter_known_cities(build_forecast_examples(air, weather), cities)
        )
    )
    is_training = col("observation_time") < at(hold_out_from)
    train_df = examples_df.filter(is_training)
    holdout_df = examples_df.filter(~is_training)
    if train_df.isEmpty():
        scored_df = holdout_df.withColumn("prediction", lit(0.0))
    else:
        scored_df = (
            LinearRegression(solver="normal", regParam=1e-4)
            .fit(train_df)
            .transform(holdout_df)
        )
    predicted_aqi = col("aqi_1") + col("level") * clip(
        nanvl("prediction", lit(0.0)), -1, 1
    )
    return scored_df.select(
        *HOUR_KEY,
        "us_aqi",
        "forecast_aqi_baseline",
        predicted_aqi.alias("predicted_aqi"),
    )
