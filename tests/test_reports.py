"""Tests for report sort order, city name lookups and dashboard publishing."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hazeline.marts import live
from hazeline.marts.build import build_marts
from hazeline.reports import queries
from hazeline.reports.publish import REPORTS, publish_dashboard
from hazeline.sources.warehouse import Warehouse
from tests.support import assert_same_rows, run_reference_sql


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (queries.risk_ranking, "position", False),
        (queries.alert_ranking, "position", False),
        (queries.city_forecast, "position", False),
        (queries.quality_report, "position", False),
        (queries.hourly_history, "observation_time", False),
        (queries.city_history, "observation_time", False),
        (queries.forecast_history, "observation_time", False),
        (queries.scored_anomalies, "observation_time", True),
        (queries.flagged_anomalies, "observation_time", True),
    ],
)
def test_report_rows_are_sorted(spark, data_dir, report, column, descending):
    column_values = report(spark, data_dir).toArrow()[column].to_pylist()
    assert len(set(column_values)) > 1 and column_values == sorted(
        column_values, reverse=descending
    )


def test_alerted_cities_follow_alert_ranking_order(spark, data_dir):
    expected_city_ids = [
        row.city_id
        for row in queries.alert_ranking(spark, data_dir).collect()
        if row.has_active_alert
    ]
    assert [
        row.city_id for row in queries.alerted_cities(spark, data_dir).collect()
    ] == expected_city_ids


def test_unknown_city_name_returns_no_rows(spark, awkward_dir):
    assert queries.city_history(spark, awkward_dir, "PORT VELMORA").isEmpty()


def test_city_name_lookup_falls_back_to_join_above_pushdown_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(live, "MAX_PUSHED_IDS", 1)
    assert_same_rows(
        queries.city_history(spark, awkward_dir),
        run_reference_sql(awkward_dir, "city_history"),
    )


def test_publish_writes_no_reports_when_latest_risk_is_empty(
    spark, empty_dir, tmp_path, caplog
):
    metrics = publish_dashboard(
        Warehouse.branch(spark, empty_dir), str(tmp_path)
    ).first()
    assert (metrics.cities_tracked, metrics.highest_aqi, metrics.active_alerts) == (
        0,
        None,
        0,
    )
    assert (
        not list(Path(tmp_path).iterdir()) and "no reports were written" in caplog.text
    )
