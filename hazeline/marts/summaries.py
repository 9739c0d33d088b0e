"""Small summaries of the hourly tables, cached per week so that a refresh avoids a full table scan."""

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, from_json, lit, to_date

from hazeline.marts import volume
from hazeline.marts.tables import HOURLY_RISK
from hazeline.session import run_concurrently
from hazeline.sources.folders import list_names
from hazeline.sources.tables import AIR_QUALITY_HOURLY, WEATHER_HOURLY, Table
from hazeline.sources.warehouse import Warehouse, week_start


def count_daily_readings(warehouse: Warehouse) -> DataFrame:
    """Count the non-null AQI ``readings`` for each ``city_id`` and ``day`` in the air-quality table."""

    def count_by_day(hourly_df: DataFrame) -> DataFrame:
        grouped = hourly_df.groupBy(
            "city_id", to_date("observation_time").alias("day"), "monday"
        )
        return grouped.agg(count("us_aqi").alias("readings"))

    return _get_cached_weekly_summary(
        warehouse, AIR_QUALITY_HOURLY, "readings", count_by_day
    )


def quality_summary(warehouse: Warehouse) -> DataFrame:
    """Build the monitoring mart by aggregating the weekly profiles."""

    def make_profile_task(table: Table) -> Callable[[], DataFrame]:
        return lambda: _get_cached_weekly_summary(
            warehouse, table, "profile", lambda df: volume.profiles(df, "monday")
        )

    tables = (WEATHER_HOURLY, AIR_QUALITY_HOURLY, HOURLY_RISK)
    return volume.aggregate_profiles(
        *run_concurrently(warehouse.spark, *map(make_profile_task, tables))
    )


def _get_cached_weekly_summary(
    warehouse: Warehouse,
    table: Table,
    name: str,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``summarize`` to a table and cache the result. ``summarize`` must group by the week column, ``monday``.

    Each week's summary is stored with a hash of that partition's file names, which change on every write. So
    only rewritten partitions are read again, regardless of which job wrote them.
    """

    def summarize_weeks(weeks: set[str] | None) -> DataFrame:
        return summarize(
            warehouse.read(table, weeks).withColumn(
                "monday", week_start(col(table.partitioned_on))
            )
        )

    if not warehouse.holds(table):
        return summarize_weeks(None).drop("monday")
    current_versions = {
        week: hashlib.sha256(
            repr(sorted(list_names(warehouse.spark, path))).encode()
        ).hexdigest()
        for week, path in warehouse.partitions(table).items()
    }
    types = dict(summarize_weeks(set()).dtypes, version="string")
    cache_table = Table(
        f"summary_{name}_{table.name}",
        types,
        key=tuple(types)[:1],
        partitioned_on="monday",
    )
    week_key = col("monday").cast("string")
    cached_versions = dict(
        warehouse.read(cache_table).select(week_key, "version").distinct().collect()
    )
    stale_weeks = {
        week
        for week in current_versions.keys() | cached_versions.keys()
        if current_versions.get(week) != cached_versions.get(week)
    }
    version = from_json(lit(json.dumps(current_versions)), "map<string, string>")[
        week_key
    ]
    warehouse.rewrite(
        cache_table,
        lambda: stale_weeks,
        lambda _: summarize_weeks(stale_weeks).withColumn("version", version),
    )
    return warehouse.read(cache_table).drop("monday", "version")
