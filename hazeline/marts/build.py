"""Rebuild a warehouse's entire analytics layer and register its models as temporary views."""

from collections.abc import Collection
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from hazeline.marts import risk, rolling, summaries
from hazeline.marts.live import LiveMarts
from hazeline.marts.tables import (
    ANOMALIES,
    BI_SUMMARY,
    BI_TRENDS,
    CITY_ALERTS,
    FORECAST,
    HOURLY_RISK,
    LATEST_RISK,
    MARTS,
    QUALITY_SUMMARY,
)
from hazeline.session import run_concurrently
from hazeline.sources.folders import scratch_space
from hazeline.sources.lanes import joining_in_lanes
from hazeline.sources.tables import Table
from hazeline.sources.warehouse import Warehouse, should_repartition_by_week

ROLLING_MARTS = (ANOMALIES, FORECAST)
#: Combined schema of the two rolling marts, which are computed together.
ROLLING_METRICS = Table(
    "rolling_figures",
    {**ANOMALIES.types, **FORECAST.types},
    ANOMALIES.key,
    "observation_time",
)


def build_marts(warehouse: Warehouse, as_of: datetime) -> dict[str, DataFrame]:
    """Rebuild all eight marts from the base tables and return the result of :func:`register_models`."""
    write_marts(warehouse, as_of, MARTS)
    return register_models(warehouse)


def write_marts(
    warehouse: Warehouse, as_of: datetime, marts: Collection[Table]
) -> None:
    """Overwrite the given marts in dependency order. Each layer reads the materialized output of earlier layers.

    The risk mart contains the only large join, so every mart that depends on that join is built after it.
    """
    read = warehouse.read
    replace = warehouse.replace
    live = LiveMarts(warehouse.read)
    layers = (
        {
            (HOURLY_RISK,): partial(_write_risk, warehouse, live),
            (CITY_ALERTS,): lambda: replace(CITY_ALERTS, live.city_alerts(as_of)),
            # Precompute daily counts so that even the first refresh avoids scanning the full history.
            ROLLING_MARTS: lambda: summaries.count_daily_readings(warehouse),
        },
        {
            (LATEST_RISK, BI_SUMMARY): partial(_write_latest, warehouse, marts),
            ROLLING_MARTS: partial(_write_rolling, warehouse, marts),
            (BI_TRENDS,): lambda: replace(
                BI_TRENDS, risk.bi_hourly_city_trends(read(HOURLY_RISK)), gather=False
            ),
            (QUALITY_SUMMARY,): lambda: replace(
                QUALITY_SUMMARY, summaries.quality_summary(warehouse)
            ),
        },
    )
    for layer in layers:
        run_concurrently(
            warehouse.spark,
            *[
                job
                for targets, job in layer.items()
                if any(mart in marts for mart in targets)
            ],
        )


def _write_risk(warehouse: Warehouse, live: LiveMarts) -> None:
    with joining_in_lanes(warehouse.spark):
        warehouse.replace(
            HOURLY_RISK,
            risk.hourly_risk_by_week(live.air, live.weather, live.cities),
            gather=False,
        )


def _write_latest(warehouse: Warehouse, marts: Collection[Table]) -> None:
    if LATEST_RISK in marts:
        warehouse.replace(
            LATEST_RISK, risk.latest_city_risk(warehouse.read(HOURLY_RISK))
        )
    if BI_SUMMARY in marts:
        warehouse.replace(
            BI_SUMMARY, risk.bi_city_risk_summary(warehouse.read(LATEST_RISK))
        )


def _write_rolling(warehouse: Warehouse, marts: Collection[Table]) -> None:
    """Write the rolling marts as projections sharing one sort by city and, for long histories, one shuffle by week."""
    with scratch_space(warehouse.spark) as scratch:
        metrics_df = rolling.with_scores_and_forecast(warehouse.read(HOURLY_RISK))
        repartition = not warehouse.holds(HOURLY_RISK) or should_repartition_by_week(
            warehouse.partitions(HOURLY_RISK)
        )
        staged_df = Warehouse(warehouse.spark, scratch.folder).replace(
            ROLLING_METRICS, metrics_df, repartition
        )
        writes = [
            partial(warehouse.replace, mart, staged_df, gather=False)
            for mart in ROLLING_MARTS
            if mart in marts
        ]
        run_concurrently(warehouse.spark, *writes)


def register_models(
    warehouse: Warehouse, since: datetime | None = None, until: datetime | None = None
) -> dict[str, DataFrame]:
    """Register the staging views and materialized marts as Spark SQL temporary views, and return them by name.

    ``since`` and ``until`` filter the hourly models to a local time range and prune weekly partitions outside it.
    """

    def read(table: Table) -> DataFrame:
        is_hourly = table.partitioned_on == "observation_time"
        return (
            warehouse.read_between(table, since, until)
            if is_hourly
            else warehouse.read(table)
        )

    missing = [mart.name for mart in MARTS if not warehouse.holds(mart)]
    if missing:
        raise FileNotFoundError(f"not built in {warehouse.root}: {', '.join(missing)}")
    live = LiveMarts(read)
    models = {
        "stg_cities": live.cities,
        "stg_weather_hourly": live.weather,
        "stg_air_quality_hourly": live.air,
        **{mart.name: read(mart) for mart in MARTS},
    }
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return models


def describe_models(models: dict[str, DataFrame]) -> DataFrame:
    """Return one row per model with its row count, city count and AQI checksum, for comparing builds."""

    def describe(name: str, df: DataFrame) -> DataFrame:
        is_mart = any(mart.name == name for mart in MARTS)
        city_count_expr = (
            "count(DISTINCT city_id)" if "city_id" in df.columns else "NULL"
        )
        aqi_sum_expr = "sum(us_aqi)" if "us_aqi" in df.columns else "NULL"
        return df.selectExpr(
            f"'{name}' AS model_name",
            f"'{'table' if is_mart else 'view'}' AS materialization",
            "count(*) AS row_count",
            f"CAST({city_count_expr} AS bigint) AS city_count",
            f"CAST({aqi_sum_expr} AS decimal(28,4)) AS aqi_sum",
        )

    return reduce(
        DataFrame.unionByName, [describe(name, df) for name, df in models.items()]
    )
