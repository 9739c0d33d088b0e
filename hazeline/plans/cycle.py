"""Periodic warehouse refresh, either in full or for a single delivery."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazeline.ingest.load import LoadReport, load_responses
from hazeline.marts.build import write_marts
from hazeline.marts.tables import (
    ANOMALIES,
    BI_SUMMARY,
    CITY_ALERTS,
    FORECAST,
    HOURLY_RISK,
    MARTS,
)
from hazeline.quality.rules import run_data_tests
from hazeline.sources.tables import Table
from hazeline.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CycleReport:
    """The load report and data test results of one refresh."""

    load: LoadReport
    tests: DataFrame


def run_cycle(
    warehouse: Warehouse,
    responses: DataFrame,
    as_of: datetime,
    strict: bool = True,
    loader: Callable[[Warehouse, DataFrame], LoadReport] = load_responses,
) -> CycleReport:
    """Load all feeds with ``loader``, rebuild every mart and run the data tests.

    Failed runs are reported and do not block the rebuild. A failed test raises if ``strict``.
    """
    load_report = loader(warehouse, responses)
    write_marts(warehouse, as_of, MARTS)
    return CycleReport(load_report, run_data_tests(warehouse, strict))


def get_city_status(warehouse: Warehouse) -> DataFrame:
    """Return one row per city with the key metrics from the materialized marts."""

    def aggregate_by_city(mart: Table, *agg_exprs: str) -> DataFrame:
        return warehouse.read(mart).groupBy("city_id").agg(*map(expr, agg_exprs))

    latest_columns = (
        "latest_observation_time",
        "us_aqi",
        "environmental_risk_score",
        "risk_label",
        "latest_ingested_at",
    )
    metric_dfs = [
        aggregate_by_city(
            HOURLY_RISK,
            "count(*) AS hour_count",
            "count_if(risk_label = 'Severe') AS severe_hours",
        ),
        aggregate_by_city(ANOMALIES, "count_if(is_aqi_anomaly) AS anomaly_count"),
        warehouse.read(BI_SUMMARY).select("city_id", *latest_columns),
        aggregate_by_city(FORECAST, "avg(forecast_absolute_error) AS forecast_mae"),
    ]
    status = reduce(
        lambda left, right: left.join(right, "city_id", "left"),
        metric_dfs,
        warehouse.read(CITY_ALERTS),
    )
    count_columns = ["hour_count", "severe_hours", "anomaly_count"]
    return status.fillna(0, count_columns).select(
        "city_id",
        "city_name",
        *count_columns,
        *latest_columns,
        "forecast_mae",
        "active_alert_count",
        "highest_alert_severity"
    )
