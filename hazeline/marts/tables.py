"""Schema definitions for the eight marts."""

from hazeline.sources.tables import (
    AIR_MEASURES,
    CITIES,
    HOUR_KEY,
    MEASURE_TYPE,
    TIMESTAMP_TYPE,
    WEATHER_MEASURES,
    Table,
)

CITY_COLUMNS = ("city_id", "city_name", "state_region", "country")
_LOCATION_COLUMNS = ("latitude", "longitude", "timezone")
_MAIN_POLLUTANTS = ("pm2_5", "pm10", "ozone")
_APPARENT_TEMPERATURE_COLUMNS = ("apparent_temperature_c", "apparent_temperature_f")
_RISK_COLUMNS = ("environmental_risk_score", "risk_label")


def _define_hourly_table(name: str, types: dict[str, str]) -> Table:
    return Table(name, types, HOUR_KEY, partitioned_on="observation_time")


def _define_city_table(name: str, types: dict[str, str]) -> Table:
    return Table(name, types, ("city_id",))


HOURLY_RISK = _define_hourly_table(
    "mart_city_hourly_risk",
    {
        **CITIES.types_of(*CITY_COLUMNS, *_LOCATION_COLUMNS),
        "observation_time": TIMESTAMP_TYPE,
        **AIR_MEASURES,
        **WEATHER_MEASURES,
        "latest_ingested_at": TIMESTAMP_TYPE,
        "aqi_category": "string",
        "environmental_risk_score": "decimal(12,6)",
        "apparent_temperature_c": MEASURE_TYPE,
        "apparent_temperature_f": "decimal(12,1)",
        "risk_label": "string",
    },
)
LATEST_RISK = _define_city_table(
    "mart_latest_city_risk", {**HOURLY_RISK.types, "rn": "bigint"}
)

_READING_TYPES = HOURLY_RISK.types_of(
    *CITY_COLUMNS, "observation_time", "us_aqi", *_MAIN_POLLUTANTS, *_RISK_COLUMNS
)
ANOMALIES = _define_hourly_table(
    "mart_aqi_anomalies",
    {
        **_READING_TYPES,
        "rolling_avg_aqi_24h": "double",
        "rolling_std_aqi_24h": "double",
        "aqi_z_score": "double",
        "is_aqi_anomaly": "boolean",
    },
)
FORECAST = _define_hourly_table(
    "mart_aqi_forecast_baseline",
    {
        **_READING_TYPES,
        "rolling_avg_aqi_6h": "double",
        "rolling_avg_aqi_12h": "double",
        "previous_aqi": MEASURE_TYPE,
        "forecast_aqi_baseline": "double",
        "forecast_absolute_error": "double",
        "forecast_aqi_category": "string",
    },
)
CITY_ALERTS = _define_city_table(
    "mart_city_weather_alerts",
    {
        **CITIES.types_of(*CITY_COLUMNS),
        "active_alert_count": "bigint",
        "highest_alert_severity": "string",
        "latest_alert_event": "string",
        "latest_alert_headline": "string",
        "latest_alert_severity": "string",
        "latest_alert_urgency": "string",
        "latest_alert_certainty": "string",
        "latest_alert_expires_at": TIMESTAMP_TYPE,
        "has_active_alert": "boolean",
        "modeled_at": TIMESTAMP_TYPE,
    },
)
QUALITY_SUMMARY = Table(
    "mart_data_quality_summary",
    {
        "table_name": "string",
        "row_count": "bigint",
        "earliest_observation_time": TIMESTAMP_TYPE,
        "latest_observation_time": TIMESTAMP_TYPE,
        "latest_ingested_at": TIMESTAMP_TYPE,
        "missing_observation_time_count": "bigint",
    },
    key=("table_name",),
)
BI_SUMMARY = _define_city_table(
    "mart_bi_city_risk_summary",
    {
        **CITIES.types_of(*CITY_COLUMNS, *_LOCATION_COLUMNS),
        "latest_observation_time": TIMESTAMP_TYPE,
        **HOURLY_RISK.types_of(
            "us_aqi", "aqi_category", *_MAIN_POLLUTANTS, *_APPARENT_TEMPERATURE_COLUMNS
        ),
        **HOURLY_RISK.types_of(
            "wind_speed_10m", "uv_index", *_RISK_COLUMNS, "latest_ingested_at"
        ),
    },
)
BI_TRENDS = _define_hourly_table(
    "mart_bi_hourly_city_trends",
    {
        **HOURLY_RISK.types_of(*CITY_COLUMNS, "observation_time"),
        "observation_date": "date",
        "observation_hour": "int",
        **HOURLY_RISK.types_of("us_aqi", "aqi_category", *_MAIN_POLLUTANTS),
        **HOURLY_RISK.types_of(
            "carbon_monoxide", "nitrogen_dioxide", "sulphur_dioxide"
        ),
        **HOURLY_RISK.types_of(
            *_APPARENT_TEMPERATURE_COLUMNS, "relative_humidity_2m", "precipitation"
        ),
        **HOURLY_RISK.types_of(
            "wind_speed_10m", "wind_gusts_10m", "uv_index", *_RISK_COLUMNS
        ),
    },
)

MARTS = (
    HOURLY_RISK,
    LATEST_RISK,
    ANOMALIES,
    FORECAST,
    CITY_ALERTS,
    QUALITY_SUMMARY,
    BI_SUMMARY,
    BI_TRENDS,
)
