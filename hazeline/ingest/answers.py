"""Validate landed responses and select the ones to load.

A *call* is a request to one feed for one city in one run, and it resolves to its first successful attempt.
An hourly feed loads all-or-nothing across a run's cities, and if it fails, the run's remaining feeds are
skipped. Failed alert calls are skipped individually.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    expr,
    greatest,
    isnull,
    lit,
    transform,
    when,
)

from hazeline.functions import bodies
from hazeline.functions.times import wall_clock
from hazeline.operators.lookup import fits_broadcast, skew_safe_join
from hazeline.operators.ranking import first_n_per_key
from hazeline.sources.feeds import (
    ALERTS,
    FEEDS,
    BACKOFF_STEP_SECONDS,
    Feed,
    is_served,
    value_for_source,
)

CALL_KEY = ("run_id", "source", "city_id")


def inspect_responses(responses: DataFrame) -> DataFrame:
    """Check each body's JSON syntax and timestamps, and add the columns needed to validate its run.

    Adds ``is_good`` (whether the attempt succeeded within the retry limit), ``problem`` (the rejection reason,
    or null), ``row_count`` and ``days`` (the dates covered by an hourly body).
    """
    is_alert = col("source") == ALERTS.source
    body = col("body")
    failure = when(~_within_retry_limit(), "beyond the retry limit").otherwise(
        _failure_reason(body.isNotNull())
    )
    parsed = responses.withColumn(
        "body", bodies.valid_json_or_null(col("response_json"))
    ).withColumns(
        {
            "failure": failure,
            "times": when(~is_alert, bodies.parse_hourly_arrays(body)["time"]),
            "alerts": when(
                is_alert,
                F.filter(
                    bodies.parse_alert_properties(body), lambda alert: alert.id != ""
                ),
            ),
        }
    )
    days = array_distinct(
        transform("times", lambda time: wall_clock(time).cast("date"))
    )
    has_invalid_time = coalesce(
        exists("alerts", bodies.has_unreadable_time), exists("days", isnull)
    )
    return parsed.withColumn("days", days).select(
        *responses.columns,
        isnull("failure").alias("is_good"),
        coalesce("failure", when(has_invalid_time, "unreadable time")).alias("problem"),
        coalesce(array_size("alerts"), array_size("times"), lit(0)).alias("row_count"),
        "days",
    )


def join_cities(df: DataFrame, responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``city_name`` and ``is_served`` (whether the feed should be polled for the city).

    ``df`` must be derived from ``responses``. If ``cities`` is too large to broadcast, only the call keys go through
    a skew-safe join with it. The bodies are then joined on the call key, so a hot city cannot overload one task.
    """
    city_lookup = cities.select("city_id", "city_name", "country", "is_active")
    if fits_broadcast(city_lookup):
        enriched = df.join(city_lookup, "city_id", "left")
    else:
        calls = skew_safe_join(
            responses.select(*CALL_KEY).distinct(), city_lookup, "city_id", CALL_KEY
        )
        enriched = df.join(calls, list(CALL_KEY), "left")
    return enriched.withColumn("is_served", is_served(col("source"))).drop(
        "country", "is_active"
    )


def select_final_responses(responses: DataFrame) -> DataFrame:
    """Return one row per call: its first successful (``is_good``) attempt, or its last if none succeeded."""
    order_columns = ("attempt", "response_id")
    success_order = [
        when(col("is_good"), col(column)).asc_nulls_last() for column in order_columns
    ]
    return first_n_per_key(
        responses, CALL_KEY, [*success_order, *map(desc, order_columns)]
    )


def compute_feed_outcomes(calls: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Compute the outcome (loaded, failed or skipped) and counts for each run and each of ``feeds``."""

    def build_counts_sql(feed: Feed) -> str:
        feed_filter = f"is_served AND source = '{feed.source}'"
        return f"""struct(
            '{feed.source}' AS source,
            {feed.is_hourly} AS is_hourly,
            count_if({feed_filter}) AS calls,
            count_if({feed_filter} AND problem IS NOT NULL) AS bad_calls,
            sum(if({feed_filter} AND problem IS NULL, row_count, 0)) AS row_count)"""

    runs = calls.groupBy("run_id").agg(
        expr(f"array({', '.join(map(build_counts_sql, feeds))}) AS feeds")
    )
    outcomes = runs.selectExpr(
        "run_id", "feeds", "posexplode(feeds) AS (step, feed)"
    ).selectExpr(
        "run_id",
        "feed.*",
        """CASE WHEN exists(slice(feeds, 1, step), f -> f.is_hourly AND f.bad_calls > 0) THEN 'skipped'
                WHEN feed.is_hourly AND feed.bad_calls > 0 THEN 'failed'
                ELSE 'loaded' END AS outcome""",
    )
    return outcomes.selectExpr(
        "run_id",
        "source",
        "outcome",
        "if(outcome = 'skipped', 0, calls) AS calls",
        "if(outcome = 'skipped', 0, bad_calls) AS bad_calls",
        "if(outcome = 'loaded', row_count, 0) AS rows_processed",
        "if(outcome = 'loaded' AND is_hourly, calls, 0) AS requests_logged",
    )


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the inspected responses for served cities that are valid, regardless of their run's outcome."""
    return responses.filter("is_served AND problem IS NULL")


def filter_loaded_responses(calls: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the valid responses whose feed neither failed nor was skipped in their run."""
    not_loaded = outcomes.filter("outcome != 'loaded'")
    return filter_valid_responses(calls).join(
        not_loaded, ["run_id", "source"], "left_anti"
    )


def refused_calls(calls: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the calls that failed an hourly feed and the skipped alert calls, each with its ``problem``."""
    feeds_with_errors = outcomes.filter("bad_calls > 0")
    rejected = calls.filter("is_served AND problem IS NOT NULL").join(
        feeds_with_errors, ["run_id", "source"], "left_semi"
    )
    return rejected.select(
        *CALL_KEY, "response_id", "attempt", "status_code", "problem"
    )


def count_rows_per_city(responses: DataFrame) -> DataFrame:
    """Count the loaded responses and rows per feed and city, alongside each feed's total row count."""
    per_city = responses.groupBy("source", "city_id", "city_name").agg(
        count("*").alias("answers_loaded"), F.sum("row_count").alias("rows_processed")
    )
    per_feed = responses.groupBy("source").agg(
        F.sum("row_count").alias("feed_rows_processed")
    )
    known_feed_totals = per_feed.filter(
        col("source").isin([feed.source for feed in FEEDS])
    )
    # Broadcast the totals (at most one row per feed); shuffling by source would put a whole feed in one task.
    return per_city.join(broadcast(known_feed_totals), "source")


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Summarize each call with its success status, final attempt and total backoff time."""
    failure = _failure_reason(bodies.is_json_object("response_json"))
    attempts = responses.filter(_within_retry_limit()).withColumn(
        "is_good", isnull(failure)
    )
    retries = greatest(col("attempt"), lit(1)) - 1
    return select_final_responses(attempts).select(
        *CALL_KEY,
        col("is_good").alias("succeeded"),
        "response_id",
        "attempt",
        "status_code",
        (retries * (retries + 1) * BACKOFF_STEP_SECONDS / 2)
        .cast("int")
        .alias("waited_seconds"),
    )


def _within_retry_limit() -> Column:
    default_limit = max(feed.max_attempts for feed in FEEDS)
    limit = coalesce(
        value_for_source({feed: feed.max_attempts for feed in FEEDS}),
        lit(default_limit),
    )
    return col("attempt") <= limit


def _failure_reason(is_well_formed: Column) -> Column:
    """Return the reason an attempt failed, or null if it succeeded."""
    status = col("status_code")
    request_failure = when(status.isNull(), "no answer").when(
        status >= 400, "error status"
    )
    return request_failure.when(~is_well_formed, "malformed body")
