"""Named streaming queries. Each streams a directory's input files into a new warehouse and returns the final state."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazeline.defaults import DELIVERED_AS_OF, EXPIRY_TIMES
from hazeline.ingest.load import compute_table_totals
from hazeline.marts.build import write_marts
from hazeline.marts.tables import CITY_ALERTS, MARTS
from hazeline.plans.cycle import get_city_status
from hazeline.sources.feeds import AIR_QUALITY
from hazeline.sources.folders import ScratchSpace
from hazeline.sources.warehouse import Warehouse
from hazeline.streaming import marts, monitors, responses
from hazeline.streaming.inbox import (
    Inbox,
    await_idle_batch,
    run_until_caught_up,
    stop_gracefully,
)


def stream_ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed responses into the raw tables and the request log, and return their totals by city."""
    return compute_table_totals(
        _run_stream(spark, data_dir, responses.stream_responses)
    )


def stream_upsert_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed updates, including late-arriving ones, and return the air quality table."""
    return _run_stream(spark, data_dir, marts.stream_updates, AIR_QUALITY).read(
        AIR_QUALITY.table
    )


def stream_refresh_marts(
    spark: SparkSession, data_dir: str, as_of: datetime = DELIVERED_AS_OF
) -> DataFrame:
    """Refresh all eight marts from the three update streams and return each city's status."""
    warehouse = _run_stream(spark, data_dir, marts.stream_marts, lambda: as_of)
    if not all(map(warehouse.holds, MARTS)):
        write_marts(warehouse, as_of, MARTS)
    return get_city_status(warehouse).drop("city_name", "latest_ingested_at")


def stream_city_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = DELIVERED_AS_OF
) -> DataFrame:
    """Return each city's alert summary, updated as alerts are extended, downgraded or moved to another city."""
    return _run_stream(spark, data_dir, marts.stream_city_alerts, lambda: as_of).read(
        CITY_ALERTS
    )


def stream_alert_expiry(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DELIVERED_AS_OF,
    later_times: Sequence[datetime] = EXPIRY_TIMES,
) -> DataFrame:
    """Snapshot each city's alert summary once the stream catches up, then at each of ``later_times`` while idle."""
    warehouse, now, snapshots = Warehouse.branch(spark, data_dir), as_of, []
    landing_zone = Inbox(
        spark, data_dir, f"{warehouse.root}/checkpoint", interval="500 milliseconds"
    )
    query = marts.stream_city_alerts(warehouse, landing_zone, lambda: now)
    try:
        for now in (as_of, *later_times):
            await_idle_batch(query)
            snapshots.append(ScratchSpace(spark).save(warehouse.read(CITY_ALERTS)))
    finally:
        stop_gracefully(query)
    alert_columns = [column for column in CITY_ALERTS.columns if "alert" in column]
    return reduce(DataFrame.union, snapshots).select(
        "city_id", "modeled_at", *alert_columns
    )


def stream_aqi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AQI spikes that remain after all streamed updates are applied."""
    warehouse = _run_stream(spark, data_dir, marts.stream_spikes)
    return (
        warehouse.read(marts.SPIKES)
        if warehouse.holds(marts.SPIKES)
        else marts.write_spikes(warehouse)
    )


def stream_latest_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest AQI and its category, using only the update stream."""
    return _run_stream(spark, data_dir, monitors.stream_aqi_board).read(
        monitors.AQI_BOARD
    )


def stream_update_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, time range and null timestamp count of both hourly feeds per three-hour window."""
    return _run_stream(spark, data_dir, monitors.stream_update_volume).read(
        monitors.UPDATE_VOLUME
    )


def _run_stream(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    *args,
) -> Warehouse:
    warehouse = Warehouse.branch(spark, data_dir)
    landing_zone = Inbox(spark, data_dir, checkpoint=f"{warehouse.root}/checkpoint")
    run_until_caught_up(lambda: start_query(warehouse, landing_zone, *args))
    return warehouse
