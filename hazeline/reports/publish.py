"""Publish precomputed report tables, so dashboard pages need no computation at read time."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from hazeline.marts.tables import (
    ANOMALIES,
    CITY_ALERTS,
    FORECAST,
    HOURLY_RISK,
    LATEST_RISK,
    QUALITY_SUMMARY,
)
from hazeline.reports import alerts, overview, risk
from hazeline.session import run_concurrently
from hazeline.sources.swaps import TableFolder
from hazeline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each published table to its report function and source mart.
REPORTS = {
    "risk_ranking": (risk.risk_ranking, LATEST_RISK),
    "hourly_history": (risk.hourly_history, HOURLY_RISK),
    "forecast_history": (risk.forecast_history, FORECAST),
    "scored_anomalies": (risk.scored_anomalies, ANOMALIES),
    "quality_report": (overview.quality_report, QUALITY_SUMMARY),
    "alert_ranking": (alerts.alert_ranking, CITY_ALERTS),
}


def publish_dashboard(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Write the six reports from a warehouse's marts to ``output_dir`` and return the headline KPIs.

    Each report's files preserve its row order, and it is fully computed before it replaces the published version.
    Nothing is written if the latest-risk mart is empty, so an empty build cannot wipe the dashboard.
    """

    def write_report(name: str) -> None:
        build_report, mart = REPORTS[name]
        TableFolder(warehouse.spark, f"{output_dir}/{name}.parquet").overwrite(
            build_report(warehouse.read(mart)), _sort_by_file_order
        )

    if warehouse.read(LATEST_RISK).isEmpty():
        log.warning("no reports were written, because %s is empty", LATEST_RISK.name)
    else:
        run_concurrently(
            warehouse.spark, *[partial(write_report, name) for name in REPORTS]
        )
    return overview.headline_kpis(
        *map(warehouse.read, (LATEST_RISK, CITY_ALERTS, ANOMALIES, FORECAST))
    )


def _sort_by_file_order(rows: DataFrame) -> DataFrame:
    return rows.orderBy("_metadata.file_name", "_metadata.row_index")
