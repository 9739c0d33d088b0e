"""Named data-quality queries over the tables in a folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.defaults import STORED_AS_OF
from hazeline.marts.build import write_marts
from hazeline.marts.tables import MARTS
from hazeline.quality import lineage, monitors, rules
from hazeline.sources.feeds import AIR_QUALITY, FEEDS, HOURLY_FEEDS
from hazeline.sources.tables import (
    API_REQUESTS,
    CITIES,
    FEED_RESPONSES,
    INCOMING_CITIES,
    Table,
)
from hazeline.sources.warehouse import Warehouse, read_table


def test_models(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = STORED_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Build all models and return their data test results. Failures are logged, or raised if ``strict``."""
    warehouse = Warehouse.branch(spark, data_dir)
    write_marts(warehouse, as_of, MARTS)
    return rules.run_data_tests(warehouse, strict)


def incoming_constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the deliveries against the not-null and unique constraints of their target tables."""
    deliveries = _read_tables_by_name(
        spark, data_dir, INCOMING_CITIES, *[feed.updates for feed in FEEDS]
    )
    return rules.check_rules(deliveries, rules.DELIVERY_RULES)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each unknown city ID in every stored and delivered table."""
    feed_tables = [table for feed in FEEDS for table in (feed.table, feed.updates)]
    child_tables = _read_tables_by_name(
        spark, data_dir, API_REQUESTS, FEED_RESPONSES, *feed_tables
    )
    return rules.find_orphan_rows(child_tables, read_table(spark, data_dir, CITIES))


def city_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Report whether each active city's hourly feeds have missed the three-hourly refresh."""
    return monitors.city_freshness(
        read_table(spark, data_dir, CITIES), _read_hourly_tables(spark, data_dir), as_of
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps to backfill in each city's stored hourly series."""
    return monitors.series_gaps(_read_hourly_tables(spark, data_dir))


def aqi_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the feed revises each hour's AQI between polls."""
    return monitors.aqi_revision_drift(read_table(spark, data_dir, AIR_QUALITY.updates))


def approx_update_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct cities and city hours in each day's deliveries; the other rows rewrite the same keys."""
    return monitors.estimate_update_coverage(
        {
            feed.source: read_table(spark, data_dir, feed.updates)
            for feed in HOURLY_FEEDS
        }
    )


def approx_most_revised_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the over-polled cities, each with at least 0.2 percent of the air-quality updates."""
    return monitors.most_revised_cities(
        read_table(spark, data_dir, AIR_QUALITY.updates)
    )


def payload_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit logged payloads for arrays that are missing, too short, too long or unknown."""
    return lineage.payload_shape_audit(read_table(spark, data_dir, API_REQUESTS))


def log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each city's stored hourly air-quality records with the latest logged responses."""
    log, stored = (
        read_table(spark, data_dir, table)
        for table in (API_REQUESTS, AIR_QUALITY.table)
    )
    return lineage.log_reconciliation(log, stored, AIR_QUALITY)


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[str, DataFrame]:
    return {table.name: read_table(spark, data_dir, table) for table in tables}


def _read_hourly_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        feed.source: read_table(spark, data_dir, feed.table) for feed in HOURLY_FEEDS
    }
