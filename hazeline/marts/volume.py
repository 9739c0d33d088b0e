"""The monitoring mart: row counts, time range and freshness of the hourly tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

# The names under which the weather, air-quality and risk tables are reported.
PROFILED_TABLE_NAMES = (
    "raw.weather_hourly",
    "raw.air_quality_hourly",
    "analytics.mart_city_hourly_risk",
)


def profiles(hours: DataFrame, *parts: str) -> DataFrame:
    """Profile an hourly table, returning one row overall or one per group of the ``parts`` columns."""
    ingested_at_col = (
        "ingested_at" if "ingested_at" in hours.columns else "latest_ingested_at"
    )
    return hours.groupBy(*parts).agg(
        count("*").alias("row_count"),
        F.min("observation_time").alias("earliest_observation_time"),
        F.max("observation_time").alias("latest_observation_time"),
        F.max(ingested_at_col).alias("latest_ingested_at"),
        count_if(isnull("observation_time")).alias("missing_observation_time_count"),
    )


def aggregate_profiles(
    weather: DataFrame, air: DataFrame, risk: DataFrame
) -> DataFrame:
    """Aggregate the ``profiles`` into one row per table; an empty table gives zero counts and null timestamps."""

    def aggregate_table(profiles_df: DataFrame, table_name: str) -> DataFrame:
        return profiles_df.selectExpr(
            f"'{table_name}' AS table_name",
            "coalesce(sum(row_count), 0) AS row_count",
            "min(earliest_observation_time) AS earliest_observation_time",
            "max(latest_observation_time) AS latest_observation_time",
            "max(latest_ingested_at) AS latest_ingested_at",
            "coalesce(sum(missing_observation_time_count), 0) AS missing_observation_time_count",
        )

    return reduce(
        DataFrame.unionByName,
        map(aggregate_table, (weather, air, risk), PROFILED_TABLE_NAMES),
    )


def data_quality_summary(
    weather: DataFrame, air: DataFrame, risk: DataFrame
) -> DataFrame:
    """Profile the two raw hourly tables and the risk mart."""
    return aggregate_profiles(*map(profiles, (weather, air, risk)))
