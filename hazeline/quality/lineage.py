"""Request log audits: payload shape checks and reconciliation against the stored hourly records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    array_union,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    struct,
    try_element_at,
    when,
)

from hazeline.functions.bodies import (
    parse_hourly_keys,
    parse_hourly_arrays,
    valid_json_or_null,
)
from hazeline.ingest.request_log import get_latest_logged_hours
from hazeline.sources.feeds import HOURLY_FEEDS, Feed, value_for_source
from hazeline.sources.tables import HOUR_KEY


def payload_shape_audit(log: DataFrame) -> DataFrame:
    """Count the logged payloads in which each array is aligned, short, long, missing or unknown.

    Flattening tolerates all of these, so this audit is what surfaces schema drift in a feed. A payload
    without a time array produces a single finding for that missing array.
    """
    measures = [name for feed in HOURLY_FEEDS for name in feed.measures]
    hourly_log = log.filter(col("source").isin([feed.source for feed in HOURLY_FEEDS]))
    parsed = hourly_log.withColumn(
        "body", valid_json_or_null(col("response_json"))
    ).withColumns(
        {
            "lists": parse_hourly_arrays(col("body"), measures),
            "keys": parse_hourly_keys(col("body")),
        }
    )
    size_entries = ", ".join(
        f"'{name}', array_size(lists.{name})" for name in ("time", *measures)
    )
    expected = value_for_source({feed: list(feed.measures) for feed in HOURLY_FEEDS})
    payloads = parsed.withColumns(
        {"lengths": expr(f"map({size_entries})"), "expected": expected}
    )

    def get_array_length(array_name: Column) -> Column:
        return try_element_at("lengths", array_name)

    hour_count = get_array_length(lit("time"))
    array_length = get_array_length(col("list_name"))
    array_names = array_remove(array_union("expected", "keys"), "time")
    exploded = payloads.withColumn(
        "list_name",
        explode(when(hour_count.isNull(), lit(["time"])).otherwise(array_names)),
    )
    finding = (
        when(
            hour_count.isNotNull() & ~array_contains("expected", col("list_name")),
            "unknown",
        )
        .when(array_length.isNull(), "missing")
        .when(array_length < hour_count, "short")
        .when(array_length > hour_count, "long")
        .otherwise("aligned")
    )
    return exploded.groupBy("source", "list_name", finding.alias("finding")).agg(
        count("*").alias("request_count"), F.min("request_id").alias("first_request_id")
    )


def log_reconciliation(log: DataFrame, stored: DataFrame, feed: Feed) -> DataFrame:
    """Count matching, differing and unmatched hours per city between the stored data and the latest logged responses."""

    def pack_measures(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*HOUR_KEY, struct(*feed.measures).alias(alias))

    joined = pack_measures(stored, "stored").join(
        pack_measures(get_latest_logged_hours(log, feed), "logged"),
        list(HOUR_KEY),
        "full",
    )
    return joined.groupBy("city_id").agg(
        count_if(col("stored") == col("logged")).alias("equal_hours"),
        count_if(col("stored") != col("logged")).alias("differing_hours"),
        count_if(isnull("logged")).alias("stored_only_hours"),
        count_if(isnull("stored")).alias("logged_only_hours"),
    )
