"""Every named query that can be expressed in SQL must match its reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from hazeline.catalog import discover_queries
from hazeline.statements import has_statement
from tests.support import force_series_chunking

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]

# Queries that return rows even for empty input, or that eagerly inspect their input.
EMPTY_INPUT_QUERIES = [
    "setup_warehouse",
    "quality_report",
    "risk_ranking",
    "city_forecast",
    "publish_dashboard",
    "scheduled_refresh",
    "incoming_constraint_checks",
    "regional_risk_segments",
    "shared_alert_zones",
    "incremental_mart_refresh",
    "stream_ingest_feeds",
    "stream_update_volume",
]


def run_selected_queries(request, spark, input_dir: str) -> dict[str, Future]:
    """Concurrently run the queries for all selected tests that use the requesting fixture."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, input_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, data_dir):
    return run_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with force_series_chunking():
        return run_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


def test_every_query_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, query in QUERIES.items()
        if not query.__doc__ or f"`{name}`" not in readme
    ] == []
