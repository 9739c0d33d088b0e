"""Load landed feed responses into a warehouse.

All runs are validated before anything is written, and every write is idempotent, so an interrupted
load can be completed by rerunning it.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from hazeline.ingest.answers import (
    CALL_KEY,
    select_final_responses,
    compute_feed_outcomes,
    inspect_responses,
    filter_loaded_responses,
    refused_calls,
    join_cities,
)
from hazeline.ingest.flatten import flatten_responses
from hazeline.ingest.request_log import append_to_log
from hazeline.operators.lookup import skew_safe_join
from hazeline.operators.ranking import last_n_per_key
from hazeline.session import run_concurrently
from hazeline.sources import tables
from hazeline.sources.feeds import FEEDS, Feed
from hazeline.sources.folders import ScratchSpace, scratch_space
from hazeline.sources.merge import upsert
from hazeline.sources.tables import Table
from hazeline.sources.warehouse import Warehouse, weeks_of

log = logging.getLogger(__name__)

LAST_LOAD_OUTCOMES = Table(
    "last_load_outcomes",
    {
        "run_id": "bigint",
        "source": "string",
        "outcome": "string",
        "calls": "bigint",
        "bad_calls": "bigint",
        "rows_processed": "bigint",
        "requests_logged": "bigint",
    },
)
LAST_LOAD_REJECTIONS = Table(
    "last_load_refusals",
    {
        **tables.FEED_RESPONSES.types_of(
            *CALL_KEY, "response_id", "attempt", "status_code"
        ),
        "problem": "string",
    },
)


@dataclass(frozen=True)
class LoadReport:
    """Result of a load: feed outcomes per run, rejected calls and the number of failed runs to report."""

    outcomes: DataFrame
    refused_calls: DataFrame
    failed_runs: int


class LoadStopped(RuntimeError):
    """Raised when ``stop_after`` ends a load before its final write."""


def load_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    stop_after: int | None = None,
) -> LoadReport:
    """Load every run in ``responses``: log the loaded hourly responses and upsert each feed's rows.

    ``stop_after`` aborts the load after that many base table writes, for testing recovery.
    """
    with scratch_space(warehouse.spark) as scratch:
        calls = scratch.save(
            resolve_calls(responses, warehouse.read(tables.CITIES), feeds)
        )
        outcomes = warehouse.replace(
            LAST_LOAD_OUTCOMES, compute_feed_outcomes(calls, feeds)
        )
        responses_to_load = filter_loaded_responses(calls, outcomes)

        write_tasks = [
            partial(_upsert_responses, warehouse, feed, responses_to_load, scratch)
            for feed in feeds
        ]
        if any(feed.is_hourly for feed in feeds):
            write_tasks.insert(0, partial(append_to_log, warehouse, responses_to_load))
        report_task = partial(_build_load_report, warehouse, calls, outcomes)
        report, *completed_writes = run_concurrently(
            warehouse.spark, report_task, *write_tasks[:stop_after]
        )
    if len(completed_writes) < len(write_tasks):
        raise LoadStopped(
            f"stopped after {len(completed_writes)} of {len(write_tasks)} writes"
        )
    return report


def resolve_calls(
    responses: DataFrame, cities: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return the final response for each call, excluding feeds that were not requested."""
    excluded_sources = [feed.source for feed in FEEDS if feed not in feeds]
    selected_responses = responses.filter(~col("source").isin(excluded_sources))
    return join_cities(
        select_final_responses(inspect_responses(selected_responses)),
        selected_responses,
        cities,
    )


def get_write_order(feed: Feed) -> list[str]:
    """Return the sort columns for last-write-wins deduplication. Within a run, cities are ordered by name."""
    city_columns = [] if feed.is_hourly else ["city_name", "city_id"]
    return ["ingested_at", "run_id", *city_columns, "position"]


def extract_feed_rows(answers: DataFrame, feed: Feed) -> DataFrame:
    """Extract the rows for a feed's table, with ``response_id`` and the write order columns but without the body."""
    feed_responses = answers.filter(col("source") == feed.source)
    select_exprs = [
        *CALL_KEY,
        "city_name",
        "response_id",
        "response_json",
        "run_at AS ingested_at",
    ]
    return flatten_responses(feed_responses.selectExpr(*select_exprs), feed).drop(
        "response_json"
    )


def join_response_bodies(alerts: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each alert to its response body. One body can contain many alerts, so deduplicate the alerts first."""
    return skew_safe_join(
        alerts,
        responses.select("response_id", "response_json"),
        "response_id",
        ["alert_id"],
    )


def record_rejections(
    warehouse: Warehouse, calls: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Overwrite the rejections table with this load's rejected calls and return them."""
    return warehouse.replace(LAST_LOAD_REJECTIONS, refused_calls(calls, outcomes))


def get_covered_weeks(answers: DataFrame, feed: Feed) -> set[str]:
    """Return the weeks covered by an hourly feed's responses, without parsing their bodies."""
    days = answers.filter(col("source") == feed.source).select(
        explode("days").alias("day")
    )
    return weeks_of(days, "day")


def compute_table_totals(warehouse: Warehouse) -> DataFrame:
    """Compute the row count, last write time and checksum per raw table and city, for comparing two loads."""

    def aggregate_by_city(
        table: Table, timestamp_column: str, measure: str | None = None
    ) -> DataFrame:
        rows = warehouse.read(table).filter("city_id IS NOT NULL")
        return rows.groupBy(lit(table.name).alias("table_name"), "city_id").agg(
            count("*").alias("row_count"),
            F.max(timestamp_column).alias("last_written_at"),
            (F.sum(measure) if measure else lit(None))
            .cast("decimal(28,4)")
            .alias("measure_sum"),
        )

    table_totals = [
        aggregate_by_city(tables.WEATHER_HOURLY, "ingested_at", "temperature_2m"),
        aggregate_by_city(tables.AIR_QUALITY_HOURLY, "ingested_at", "us_aqi"),
        aggregate_by_city(tables.WEATHER_ALERTS, "ingested_at"),
        aggregate_by_city(tables.API_REQUESTS, "requested_at"),
    ]
    return reduce(DataFrame.unionByName, table_totals)


def compute_feed_totals(warehouse: Warehouse) -> DataFrame:
    """Compute each feed's table row count, request log row count and table checksum."""
    union_inputs = [
        warehouse.read(tables.API_REQUESTS).selectExpr(
            "source", "false AS stored", "NULL AS measure"
        )
    ]
    for feed, measure in zip(FEEDS, ("temperature_2m", "us_aqi", "NULL")):
        union_inputs.append(
            warehouse.read(feed.table).selectExpr(f"'{feed.source}'", "true", measure)
        )
        union_inputs.append(
            warehouse.spark.range(1).selectExpr(f"'{feed.source}'", "NULL", "NULL")
        )
    return (
        reduce(DataFrame.union, union_inputs)
        .groupBy("source")
        .agg(
            count_if("stored").alias("table_rows"),
            count_if(~col("stored")).alias("log_rows"),
            F.sum("measure").cast("decimal(28,4)").alias("measure_sum"),
        )
    )


def _upsert_responses(
    warehouse: Warehouse, feed: Feed, answers: DataFrame, scratch: ScratchSpace
) -> None:
    latest_rows = last_n_per_key(
        extract_feed_rows(answers, feed), feed.table.key, get_write_order(feed)
    )
    if feed.is_hourly:
        upsert(
            warehouse,
            feed.table,
            scratch.save(latest_rows.select(feed.table.columns)),
            reduced=True,
        )
    else:
        upsert(
            warehouse,
            feed.table,
            join_response_bodies(
                scratch.save(latest_rows), answers.filter(col("source") == feed.source)
            ),
        )


def _build_load_report(
    warehouse: Warehouse, calls: DataFrame, outcomes: DataFrame
) -> LoadReport:
    rejected = record_rejections(warehouse, calls, outcomes)
    failed_runs, skipped_calls = outcomes.selectExpr(
        "count_if(outcome = 'failed')",
        "coalesce(sum(bad_calls) FILTER (WHERE outcome = 'loaded'), 0)",
    ).first()
    if failed_runs or skipped_calls:
        message = "%d runs failed and %d alert calls were skipped; see %s"
        log.warning(message, failed_runs, skipped_calls, LAST_LOAD_REJECTIONS.name)
    return LoadReport(outcomes, rejected, failed_runs)
