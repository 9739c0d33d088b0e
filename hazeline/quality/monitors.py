"""Hourly feed monitors: freshness, gaps, revisions and update volume."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    floor,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    when,
    xxhash64,
)

from hazeline.functions.bands import aqi_category
from hazeline.functions.times import (
    HOUR_MICROS,
    at,
    micros_between,
    whole_minutes_between,
)
from hazeline.operators.series import Series
from hazeline.sources.tables import HOUR_KEY

REFRESH_INTERVAL = timedelta(hours=3)

# A sketch keeps 2**14 hashes: it is exact up to that count and has a standard error of 0.8% above.
_SKETCH_SIZE_LOG2 = 14
_SKETCHES_PER_MERGE = 1_000


def union_sources(sources: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the given columns of several tables, tagging each row with its ``source``."""
    tagged_dfs = [
        df.select(lit(source).alias("source"), *columns)
        for source, df in sources.items()
    ]
    return reduce(DataFrame.union, tagged_dfs)


def city_freshness(
    cities: DataFrame,
    sources: Mapping[str, DataFrame],
    as_of: datetime,
    interval: timedelta = REFRESH_INTERVAL,
) -> DataFrame:
    """Return the latest ingestion time and a staleness flag for each active city and source."""
    ingestion_stats = (
        union_sources(sources, *HOUR_KEY, "ingested_at")
        .groupBy("city_id", "source")
        .agg(
            count("*").alias("row_count"),
            F.max("observation_time").alias("latest_observation_time"),
            F.max("ingested_at").alias("latest_ingested_at"),
        )
    )
    expected = cities.filter("is_active").select(
        "city_id", explode(lit(list(sources))).alias("source")
    )
    latest_ingested_at = col("latest_ingested_at")
    return expected.join(ingestion_stats, ["city_id", "source"], "left").withColumns(
        {
            "row_count": coalesce("row_count", lit(0)),
            "age_minutes": whole_minutes_between(latest_ingested_at, at(as_of)),
            "is_stale": latest_ingested_at.isNull()
            | (latest_ingested_at < at(as_of - interval)),
        }
    )


def series_gaps(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Find consecutive observations of a source and city that are more than an hour apart."""
    source_names = lit(list(sources))
    hourly_df = union_sources(sources, *HOUR_KEY).withColumn(
        "source", array_position(source_names, col("source")).cast("int")
    )
    lagged = Series.measure(
        hourly_df, ["source", "city_id"], ["observation_time"]
    ).look_back(
        hourly_df, 1, lambda window: {"gap_after": lag("observation_time").over(window)}
    )
    gap_micros = micros_between(col("gap_after"), col("observation_time"))
    return lagged.filter(gap_micros > HOUR_MICROS).select(
        element_at(source_names, col("source")).alias("source"),
        "city_id",
        "gap_after",
        col("observation_time").alias("gap_before"),
        call_function("div", gap_micros - 1, lit(HOUR_MICROS)).alias("missing_hours"),
    )


def aqi_revision_drift(updates: DataFrame) -> DataFrame:
    """Measure how much the AQI changed between polls for each city hour with multiple versions."""
    order = ("ingested_at", "update_id")
    versions = updates.select(*HOUR_KEY, *order, "us_aqi").dropna()
    series = Series.measure(versions, HOUR_KEY, order)

    aqi = col("us_aqi")
    previous_aqi = col("previous_aqi")
    lagged = series.look_back(
        versions.distinct(), 1, lambda window: {"previous_aqi": lag(aqi).over(window)}
    )
    drift = lagged.groupBy(*HOUR_KEY).agg(
        count("*").alias("version_count"),
        F.max(when(previous_aqi.isNull(), aqi)).alias("first_aqi"),
        max_by(aqi, struct(*order)).alias("last_aqi"),
        F.max(F.abs(aqi - previous_aqi)).cast("decimal(28,4)").alias("largest_step"),
        count_if(aqi_category(aqi) != aqi_category(previous_aqi)).alias(
            "category_changes"
        ),
    )
    return drift.filter("version_count >= 2")


def estimate_update_coverage(updates: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and estimate distinct cities and city hours per source and ingestion date.

    Theta sketches keep the lowest hashes seen, so duplicates and row order do not affect an estimate. They
    are merged in two stages, since one task per day would otherwise get a sketch from every input partition.
    """
    sketch_inputs = {
        "approx_cities": col("city_id"),
        "approx_city_hours": xxhash64(*HOUR_KEY),
    }
    valid_df = union_sources(updates, *HOUR_KEY, "ingested_at").dropna(
        subset=list(HOUR_KEY)
    )
    grouping = {
        "ingest_date": to_date("ingested_at"),
        "lot": floor(spark_partition_id() / _SKETCHES_PER_MERGE),
    }
    sketches = [
        theta_sketch_agg(value, _SKETCH_SIZE_LOG2).alias(name)
        for name, value in sketch_inputs.items()
    ]
    partial_aggs = (
        valid_df.withColumns(grouping)
        .groupBy("source", *grouping)
        .agg(count("*").alias("rows"), *sketches)
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_SIZE_LOG2)).alias(name)
        for name in sketch_inputs
    ]
    return partial_aggs.groupBy("source", "ingest_date").agg(
        F.sum("rows").alias("row_count"), *estimates
    )


def most_revised_cities(updates: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return the cities that account for at least ``1 / share_denominator`` of the updates.

    The counts are exact. They are partially aggregated before the shuffle, whereas a frequent-items sketch
    would have one task merge the sketches of all input partitions.
    """
    counts = (
        updates.filter("city_id IS NOT NULL")
        .groupBy("city_id")
        .agg(count("*").alias("approx_rows"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("approx_rows")).scalar()
    )
    return with_total.filter(
        col("approx_rows") * share_denominator >= col("total_rows")
    )
