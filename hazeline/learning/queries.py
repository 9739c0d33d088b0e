"""Named queries that train and apply a model on the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.defaults import HOLD_OUT_FROM
from hazeline.learning import forecast, segments, warning
from hazeline.marts.live import LiveMarts


def learned_aqi_forecast(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Forecast AQI one step ahead over the holdout period, using a model trained on earlier hours."""
    marts = LiveMarts.of(spark, data_dir)
    return forecast.learned_forecast(
        marts.air, marts.weather, marts.cities, hold_out_from
    )


def learned_unhealthy_air_warning(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Predict, for each holdout hour, the probability that the AQI exceeds 100 six hours later."""
    marts = LiveMarts.of(spark, data_dir)
    return warning.learned_warning(
        marts.air, marts.weather, marts.cities, hold_out_from
    )


def learned_city_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into up to four segments by their daily AQI profile."""
    return segments.cluster_cities(LiveMarts.of(spark, data_dir).air)
