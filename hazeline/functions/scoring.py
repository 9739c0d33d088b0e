"""Environmental risk scoring. Uses exact decimal arithmetic because band boundaries are inclusive."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

# Weights of the two pollution terms, then the thresholds and points of the three weather bonuses.
AQI_WEIGHT = Decimal("0.7")
PM2_5_WEIGHT = Decimal("0.2")
HEAT_FROM, HEAT_POINTS = 95, 10
CALM_WIND_UP_TO = 3
CALM_AQI_FROM = 100
CALM_POINTS = 5
UV_FROM, UV_POINTS = 8, 5


def risk_score(
    us_aqi: str = "us_aqi",
    pm2_5: str = "pm2_5",
    apparent_temperature: str = "apparent_temperature",
    wind_speed_10m: str = "wind_speed_10m",
    uv_index: str = "uv_index",
    *,
    heat_from: int | Decimal = HEAT_FROM,
) -> Column:
    """Compute an hourly score from 0 to 100: weighted pollution plus points for heat, stagnant smog and high UV.

    The string arguments are input column names. Null inputs contribute 0, so the score is never null.
    """
    zero = lit(0)
    pollution = (
        coalesce(us_aqi, zero) * AQI_WEIGHT + coalesce(pm2_5, zero) * PM2_5_WEIGHT
    )
    is_hot = col(apparent_temperature) >= heat_from
    is_stagnant_smog = (col(wind_speed_10m) <= CALM_WIND_UP_TO) & (
        col(us_aqi) >= CALM_AQI_FROM
    )
    is_high_uv = col(uv_index) >= UV_FROM
    bonus = (
        _points_if(is_hot, HEAT_POINTS)
        + _points_if(is_stagnant_smog, CALM_POINTS)
        + _points_if(is_high_uv, UV_POINTS)
    )
    return least(greatest(pollution + bonus, zero), lit(100)).cast("decimal(12,6)")


def fahrenheit(celsius: Column) -> Column:
    """Convert Celsius to Fahrenheit, rounding half away from zero to one decimal place."""
    return (celsius * Decimal("1.8") + 32).cast("decimal(12,1)")


def _points_if(condition: Column, points: int) -> Column:
    return when(condition, points).otherwise(0)
