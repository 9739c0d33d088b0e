"""Named end-to-end jobs. Each runs in a new warehouse initialized from the tables in a folder."""

from contextlib import suppress
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from hazeline.defaults import DELIVERED_AS_OF, STORED_AS_OF
from hazeline.ingest.cycles import CYCLES, load_new_runs
from hazeline.ingest.load import (
    LoadStopped,
    compute_feed_totals,
    load_responses,
    compute_table_totals,
)
from hazeline.ingest.updates import merge_deliveries
from hazeline.marts.build import write_marts
from hazeline.marts.refresh import refresh_marts
from hazeline.marts.tables import ANOMALIES, FORECAST, HOURLY_RISK
from hazeline.plans.cycle import get_city_status, run_cycle
from hazeline.sources.feeds import HOURLY_FEEDS
from hazeline.sources.folders import ScratchSpace
from hazeline.sources.tables import FEED_RESPONSES, HOUR_KEY
from hazeline.sources.warehouse import Warehouse, read_table


def scheduled_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = DELIVERED_AS_OF
) -> DataFrame:
    """Load all feeds, rebuild and test every mart, and return each city's updated status."""
    warehouse = Warehouse.branch(spark, data_dir)
    run_cycle(
        warehouse, read_table(spark, data_dir, FEED_RESPONSES), as_of, strict=False
    )
    return get_city_status(warehouse).drop("severe_hours")


def resume_ingestion(
    spark: SparkSession, data_dir: str, stop_after: int = 2
) -> DataFrame:
    """Simulate failure recovery: interrupt a load between two writes, rerun it and return table totals by city.

    The second load relies only on the state persisted in the warehouse folder.
    """
    interrupted = Warehouse.branch(spark, data_dir)
    with suppress(LoadStopped):
        load_responses(
            interrupted,
            read_table(spark, data_dir, FEED_RESPONSES),
            stop_after=stop_after,
        )

    reopened = Warehouse(spark, interrupted.root, origin=data_dir)
    load_responses(reopened, read_table(spark, data_dir, FEED_RESPONSES))
    return compute_table_totals(reopened)


def ingest_new_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental load cycles: the first half of the responses, the rest, and one with no new data.

    Returns the load results per cycle and feed, with the size of that feed's tables after the cycle.
    """
    responses = read_table(spark, data_dir, FEED_RESPONSES)
    min_id, max_id = responses.agg(
        zeroifnull(F.min("response_id")), zeroifnull(F.max("response_id"))
    ).first()
    root = Warehouse.branch(spark, data_dir).root
    scratch = ScratchSpace(spark)
    reports = []
    for cycle, cutoff_id in enumerate([(min_id + max_id) // 2, max_id, max_id], 1):
        warehouse = Warehouse(spark, root, origin=data_dir)
        load_new_runs(warehouse, responses.filter(col("response_id") <= cutoff_id))
        cycle_log = warehouse.read(CYCLES).filter(col("cycle") == cycle)
        totals = compute_feed_totals(warehouse)
        reports.append(
            scratch.save(
                cycle_log.join(totals, "source").select(
                    *CYCLES.columns, *totals.columns[1:]
                )
            )
        )
    return reduce(DataFrame.union, reports)


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the risk, anomaly and forecast marts, merge the deliveries and recompute only the affected data.

    Returns every hour of the refreshed marts with its risk, z-score and forecast.
    """
    warehouse = Warehouse.branch(spark, data_dir)
    marts = (HOURLY_RISK, ANOMALIES, FORECAST)
    write_marts(warehouse, STORED_AS_OF, marts)
    deliveries = {
        feed: read_table(spark, data_dir, feed.updates) for feed in HOURLY_FEEDS
    }
    refresh_marts(
        warehouse, merge_deliveries(warehouse, deliveries), DELIVERED_AS_OF, marts
    )

    risk_columns = (
        "us_aqi",
        "environmental_risk_score",
        "risk_label",
        "latest_ingested_at",
    )
    hourly_df = warehouse.read(HOURLY_RISK).select(*HOUR_KEY, *risk_columns)
    for mart, metrics in (
        (ANOMALIES, ["aqi_z_score", "is_aqi_anomaly"]),
        (FORECAST, ["forecast_aqi_baseline"]),
    ):
        hourly_df = hourly_df.join(
            warehouse.read(mart).select(*HOUR_KEY, *metrics).hint("merge"),
            list(HOUR_KEY),
            "left",
        )
    return hourly_df
