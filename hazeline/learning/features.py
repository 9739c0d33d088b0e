"""Shared feature engineering helpers."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, cos, hour, sin, when, zeroifnull

from hazeline.marts.risk import readings, with_weather
from hazeline.sources.tables import HOUR_KEY

# Weather features and their plausible ranges. Out-of-range values are clipped.
WEATHER_RANGES = {
    "wind_speed_10m": (0, 80),
    "precipitation": (0, 10),
    "relative_humidity_2m": (0, 100),
}


def build_hourly_inputs(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Return hourly AQI readings with ``aqi`` and the clipped weather features, where available, as doubles."""
    clipped_weather = [
        clip(col(name).cast("double"), *bounds).alias(name)
        for name, bounds in WEATHER_RANGES.items()
    ]
    aqi = col("us_aqi").cast("double").alias("aqi")
    return with_weather(readings(air), weather).select(
        *HOUR_KEY, "us_aqi", aqi, *clipped_weather
    )


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def daily_fourier_terms(harmonics: int = 2) -> list[Column]:
    """Return sine and cosine terms of the local hour so a linear model can capture daily seasonality."""
    angle = hour("observation_time") * (2 * math.pi / 24)
    return [
        trig_func(angle * harmonic)
        for harmonic in range(1, harmonics + 1)
        for trig_func in (sin, cos)
    ]


def feature_array(features: Sequence[Column]) -> Column:
    """Assemble the ``features`` array column, imputing nulls with 0."""
    return array(*map(zeroifnull, features)).alias("features")


def vectorise_features(examples_df: DataFrame) -> DataFrame:
    """Convert the ``features`` array column to an MLlib vector."""
    return examples_df.withColumn("features", array_to_vector("features"))
