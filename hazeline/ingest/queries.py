"""Named ingestion queries. Queries that write use a new warehouse and never modify the input."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.defaults import STORED_AS_OF
from hazeline.ingest import answers, cities, flatten, load
from hazeline.ingest.request_log import append_to_log, flatten_request_log, replay_log
from hazeline.ingest.updates import merge_updates
from hazeline.operators.ranking import first_n_per_key
from hazeline.sources.feeds import (
    AIR_QUALITY,
    ALERTS,
    WEATHER,
    Feed,
    plan_requests,
    get_polled_cities,
)
from hazeline.sources.folders import checkpoint_rows, new_temp_path, scratch_space
from hazeline.sources.tables import (
    API_REQUESTS,
    CITIES,
    FEED_RESPONSES,
    HOUR_KEY,
    INCOMING_CITIES,
)
from hazeline.sources.warehouse import Warehouse, read_table


def setup_warehouse(
    spark: SparkSession, data_dir: str, run_at: datetime = STORED_AS_OF
) -> DataFrame:
    """Initialize a warehouse with the stored cities, register incoming cities and return the cities table."""
    warehouse = Warehouse(spark, new_temp_path(spark, "warehouse"))
    warehouse.replace(CITIES, read_table(spark, data_dir, CITIES))
    cities.setup_warehouse(
        warehouse, read_table(spark, data_dir, INCOMING_CITIES), run_at
    )
    return warehouse.read(CITIES)


def active_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities polled for the hourly feeds, ordered by name."""
    return get_polled_cities(read_table(spark, data_dir, CITIES), WEATHER)


def alert_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities polled for alerts, ordered by name."""
    return get_polled_cities(read_table(spark, data_dir, CITIES), ALERTS)


def feed_requests(
    spark: SparkSession, data_dir: str, base_urls: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the requests that one polling run would send."""
    return plan_requests(read_table(spark, data_dir, CITIES), base_urls)


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success status, attempt number and wait time of each recorded API call."""
    return answers.fetch_outcomes(read_table(spark, data_dir, FEED_RESPONSES))


def flatten_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each logged weather response into one typed row per hour."""
    return _flatten_log(spark, data_dir, WEATHER)


def flatten_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each logged air-quality response into one typed row per hour."""
    return _flatten_log(spark, data_dir, AIR_QUALITY)


def flatten_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each successful alert response into one typed row per alert."""
    successful_df = read_table(spark, data_dir, FEED_RESPONSES).filter(
        "source = 'alerts' AND status_code < 400"
    )
    deduplicated_df = first_n_per_key(
        successful_df, FEED_RESPONSES.key, FEED_RESPONSES.key
    )
    alert_columns = [
        column
        for column in ALERTS.table.columns
        if column not in ("source", "ingested_at")
    ]
    return flatten.flatten_alerts(deduplicated_df).select(
        "response_id", "position", *alert_columns, "has_unreadable_time"
    )


def upsert_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the hourly weather updates and return the resulting table."""
    return _merge_delivery(spark, data_dir, WEATHER)


def upsert_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the hourly air-quality updates and return the resulting table."""
    return _merge_delivery(spark, data_dir, AIR_QUALITY)


def upsert_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the alert updates and return the resulting table."""
    return _merge_delivery(spark, data_dir, ALERTS)


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather responses, all-or-nothing per run, and return the resulting table."""
    return _load_feed(spark, data_dir, WEATHER)


def ingest_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the air-quality responses, all-or-nothing per run, and return the resulting table."""
    return _load_feed(spark, data_dir, AIR_QUALITY)


def ingest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the alert responses, skipping failed API calls, and return the resulting table."""
    return _load_feed(spark, data_dir, ALERTS)


def ingest_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three feeds and return the outcome (loaded, failed or skipped) per run and feed."""
    responses_df = read_table(spark, data_dir, FEED_RESPONSES)
    return load.load_responses(Warehouse.branch(spark, data_dir), responses_df).outcomes


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses and rows a load would process per feed and city, without loading any data."""
    calls_df = _load_inspected_calls(spark, data_dir)
    return answers.count_rows_per_city(
        answers.filter_loaded_responses(
            calls_df, answers.compute_feed_outcomes(calls_df)
        )
    )


def refused_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API calls that would fail a run or be skipped, with reasons, without loading any data."""
    calls_df = _load_inspected_calls(spark, data_dir)
    return answers.refused_calls(calls_df, answers.compute_feed_outcomes(calls_df))


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the hourly feed responses of all loadable runs to the request log and return the new rows."""
    warehouse = Warehouse.branch(spark, data_dir)
    responses_df = read_table(spark, data_dir, FEED_RESPONSES)
    with scratch_space(spark) as scratch:
        calls_df = scratch.save(
            load.resolve_calls(responses_df, warehouse.read(CITIES))
        )
        loaded_df = answers.filter_loaded_responses(
            calls_df, scratch.save(answers.compute_feed_outcomes(calls_df))
        )
        appended_df = append_to_log(warehouse, loaded_df)
    other_columns = [
        column for column in API_REQUESTS.columns if column not in answers.CALL_KEY
    ]
    return appended_df.select(*answers.CALL_KEY, *other_columns)


def replay_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both hourly tables from the request log alone and return them joined on city and hour."""
    empty_warehouse = Warehouse(spark, new_temp_path(spark, "warehouse"))
    return replay_log(read_table(spark, data_dir, API_REQUESTS), empty_warehouse)


def _flatten_log(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    flattened_df = flatten_request_log(read_table(spark, data_dir, API_REQUESTS), feed)
    return flattened_df.selectExpr("request_id", "position", *HOUR_KEY, *feed.measures)


def _merge_delivery(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.branch(spark, data_dir)
    merge_updates(warehouse, feed, read_table(spark, data_dir, feed.updates))
    return warehouse.read(feed.table)


def _load_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.branch(spark, data_dir)
    load.load_responses(warehouse, read_table(spark, data_dir, FEED_RESPONSES), [feed])
    return warehouse.read(feed.table)


def _load_inspected_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved API calls without response bodies, checkpointed so each body is parsed only once."""
    calls_df = load.resolve_calls(
        read_table(spark, data_dir, FEED_RESPONSES), read_table(spark, data_dir, CITIES)
    )
    return checkpoint_rows(calls_df.drop("request_url", "response_json", "days"))
