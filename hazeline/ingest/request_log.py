"""Write and replay the request log, which stores the full body of every loaded hourly feed response."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hazeline.ingest.answers import CALL_KEY
from hazeline.ingest.flatten import flatten_hourly
from hazeline.operators.ranking import get_max_id, last_n_per_key, with_surrogate_ids
from hazeline.session import run_concurrently
from hazeline.sources.feeds import HOURLY_FEEDS, Feed, value_for_source
from hazeline.sources.tables import API_REQUESTS, HOUR_KEY
from hazeline.sources.warehouse import Warehouse, weeks_of


def log_rows(answers: DataFrame, log_df: DataFrame, after: int) -> DataFrame:
    """Build log rows, with ids above ``after``, for hourly feed responses whose call key is not in ``log_df``."""
    hourly_df = answers.filter(
        col("source").isin([feed.source for feed in HOURLY_FEEDS])
    )
    unlogged_df = hourly_df.join(log_df, list(CALL_KEY), "left_anti")
    endpoint = value_for_source({feed: feed.endpoint for feed in HOURLY_FEEDS})
    entries_df = unlogged_df.withColumns(
        {"endpoint": endpoint, "requested_at": col("run_at")}
    )
    return with_surrogate_ids(entries_df, CALL_KEY, "request_id", after).selectExpr(
        *API_REQUESTS.stored_types
    )


def append_to_log(warehouse: Warehouse, answers: DataFrame) -> DataFrame:
    """Idempotently append hourly feed responses to the request log and return the new rows."""
    max_request_id = get_max_id(warehouse.read(API_REQUESTS), "request_id")
    weeks = weeks_of(answers, "run_at")
    log_df = warehouse.read(API_REQUESTS, weeks, lineage=True)
    warehouse.append(
        API_REQUESTS, log_rows(answers, log_df, after=max_request_id), weeks
    )
    return warehouse.read(API_REQUESTS, weeks, lineage=True).filter(
        col("request_id") > max_request_id
    )


def flatten_request_log(log_df: DataFrame, feed: Feed) -> DataFrame:
    """Flatten a feed's logged responses into hourly rows, keeping the request id, city and request time."""
    feed_log_df = log_df.filter(col("source") == feed.source)
    return flatten_hourly(
        feed_log_df.select("request_id", "city_id", "requested_at", "response_json"),
        feed,
    )


def get_latest_logged_hours(log_df: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's latest logged record for each city and hour."""
    valid_df = flatten_request_log(log_df, feed).dropna(subset=list(HOUR_KEY))
    return last_n_per_key(
        valid_df, HOUR_KEY, ["requested_at", "request_id", "position"]
    )


def replay_log(log_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite both hourly tables from the log alone and return their full outer join on city and hour.

    Each row includes the request ids of its weather and air-quality records for lineage.
    """

    def rebuild_table(feed: Feed) -> DataFrame:
        table_with_lineage = replace(
            feed.table, lineage={**feed.table.lineage, "request_id": "bigint"}
        )
        audit_columns = {"source": lit(feed.source), "ingested_at": col("requested_at")}
        warehouse.replace(
            table_with_lineage,
            get_latest_logged_hours(log_df, feed).withColumns(audit_columns),
        )
        request_id_expr = f"request_id AS {feed.source}_request_id"
        return warehouse.read(table_with_lineage, lineage=True).selectExpr(
            *HOUR_KEY, *feed.measures, request_id_expr
        )

    weather_df, air_df = run_concurrently(
        warehouse.spark,
        *[lambda feed=feed: rebuild_table(feed) for feed in HOURLY_FEEDS],
    )
    measures = [name for feed in HOURLY_FEEDS for name in feed.measures]
    request_id_columns = [f"{feed.source}_request_id" for feed in HOURLY_FEEDS]
    return weather_df.join(air_df, list(HOUR_KEY), "full").select(
        *HOUR_KEY, *measures, *request_id_columns
    )
