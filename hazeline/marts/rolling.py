"""The anomaly and forecast marts, which compare each AQI reading with the preceding readings.

Windows are row-based, not time-based: after a gap or a null AQI they extend further back in time.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from hazeline.functions.bands import aqi_category
from hazeline.functions.statistics import (
    window_moments,
    rolling_mean,
    detect_spike,
    ticks,
)
from hazeline.marts.risk import readings
from hazeline.marts.tables import ANOMALIES, FORECAST
from hazeline.operators.series import Series, profile_city_series

# The z-score window size in readings, and the minimum z-score flagged as a spike.
ANOMALY_LOOKBACK, ANOMALY_THRESHOLD = 24, 2.5
# Window sizes of the forecast's two moving averages, in readings.
SHORT_AVERAGE, LONG_AVERAGE = 6, 12


class _WindowMetrics(NamedTuple):
    """Window columns over up to ``depth`` preceding readings, and the columns derived from them."""

    depth: int
    over_history: Callable[[WindowSpec], dict[str, Column]]
    derived: dict[str, Column]


def _build_anomaly_metrics(
    lookback: int = ANOMALY_LOOKBACK, threshold: float = ANOMALY_THRESHOLD
) -> _WindowMetrics:
    def build_moments(window: WindowSpec) -> dict[str, Column]:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        expired_frame = window.rowsBetween(Window.unboundedPreceding, -lookback - 1)
        return {"_history": window_moments(col("_aqi"), preceding_frame, expired_frame)}

    score = detect_spike(col("_aqi"), col("_history"), threshold)
    derived_cols = {
        "rolling_avg_aqi_24h": score.mean,
        "rolling_std_aqi_24h": score.deviation,
        "aqi_z_score": score.z_score,
        "is_aqi_anomaly": score.is_flagged,
    }
    return _WindowMetrics(lookback, build_moments, derived_cols)


def _build_forecast_metrics(
    short: int = SHORT_AVERAGE, long: int = LONG_AVERAGE
) -> _WindowMetrics:
    def build_baselines(window: WindowSpec) -> dict[str, Column]:
        return {
            "rolling_avg_aqi_6h": rolling_mean(
                col("_aqi"), window.rowsBetween(-short, -1)
            ),
            "rolling_avg_aqi_12h": rolling_mean(
                col("_aqi"), window.rowsBetween(-long, -1)
            ),
            "previous_aqi": lag("us_aqi").over(window),
        }

    forecast = col("rolling_avg_aqi_6h")
    derived_cols = {
        "forecast_aqi_baseline": forecast,
        "forecast_absolute_error": F.abs(col("us_aqi") - forecast),
        "forecast_aqi_category": aqi_category(forecast),
    }
    return _WindowMetrics(max(short, long), build_baselines, derived_cols)


def _with_window_metrics(
    hourly_df: DataFrame, series: Series, *metric_specs: _WindowMetrics
) -> DataFrame:
    def build_window_cols(window: WindowSpec) -> dict[str, Column]:
        return {
            name: column
            for spec in metric_specs
            for name, column in spec.over_history(window).items()
        }

    readings_df = readings(hourly_df).withColumn("_aqi", ticks("us_aqi"))
    windowed_df = series.look_back(
        readings_df, max(spec.depth for spec in metric_specs), build_window_cols
    )
    derived_cols = {
        name: column for spec in metric_specs for name, column in spec.derived.items()
    }
    return windowed_df.withColumns(derived_cols).drop("_aqi", "_history")


def with_anomaly_scores(
    hourly_df: DataFrame,
    series: Series,
    lookback: int = ANOMALY_LOOKBACK,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Keep rows with a non-null AQI and add the rolling mean, standard deviation, z-score and anomaly flag."""
    return _with_window_metrics(
        hourly_df, series, _build_anomaly_metrics(lookback, threshold)
    )


def with_baseline_forecast(
    hourly_df: DataFrame,
    series: Series,
    short: int = SHORT_AVERAGE,
    long: int = LONG_AVERAGE,
) -> DataFrame:
    """Keep rows with a non-null AQI and add a forecast from the preceding readings, with its absolute error.

    The forecast is the short moving average, which is non-null whenever the other two baselines are.
    """
    return _with_window_metrics(hourly_df, series, _build_forecast_metrics(short, long))


def with_scores_and_forecast(risk: DataFrame) -> DataFrame:
    """Add the anomaly and forecast columns, profiling and sorting the series only once."""
    return _with_window_metrics(
        risk,
        profile_city_series(risk),
        _build_anomaly_metrics(),
        _build_forecast_metrics(),
    )


def aqi_anomalies(
    risk: DataFrame,
    series: Series | None = None,
    lookback: int = ANOMALY_LOOKBACK,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Compute each reading's z-score against the city's previous readings; only upward spikes are flagged."""
    scored_df = with_anomaly_scores(
        risk, series or profile_city_series(risk), lookback, threshold
    )
    return scored_df.selectExpr(*ANOMALIES.columns)


def aqi_forecast_baseline(
    risk: DataFrame,
    series: Series | None = None,
    short: int = SHORT_AVERAGE,
    long: int = LONG_AVERAGE,
) -> DataFrame:
    """Compute a one-step moving-average forecast of each reading, with its error and category."""
    forecast_df = with_baseline_forecast(
        risk, series or profile_city_series(risk), short, long
    )
    return forecast_df.selectExpr(*FORECAST.columns)
