"""Co-partitioning of hourly rows, so that joins, windows and partitioned writes reuse a single shuffle.

A *lane* is a shuffle bucket holding a subset of one week's cities. Repartitioning by bucket co-locates the rows of
each city and hour and groups them by week, so they can be joined, ranked and written without another shuffle.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    xxhash64,
)

from hazeline.sources.warehouse import week_start

SHUFFLE_BUCKET_COLUMN = "_lane"
ROWS_PER_LANE = 50_000

_SHUFFLE_BY_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


@dataclass(frozen=True)
class Lanes:
    """Shuffle bucket counts for the weeks that need more than one bucket."""

    per_week: Mapping[str, int]

    @classmethod
    def measure(cls, *hourly_dfs: DataFrame) -> "Lanes":
        """Derive bucket counts from weekly row counts. Reads only timestamps and collects at most one row per week."""
        week_dfs = [
            df.select(week_start(col("observation_time")).alias("week"))
            for df in hourly_dfs
        ]
        counts_df = (
            reduce(DataFrame.union, week_dfs)
            .groupBy("week")
            .count()
            .filter(col("count") > ROWS_PER_LANE)
        )
        large_weeks = counts_df.selectExpr("string(week)", "count").collect()
        return cls(
            {
                week: math.ceil(row_count / ROWS_PER_LANE)
                for week, row_count in large_weeks
            }
        )

    def mark(self, hourly_df: DataFrame) -> DataFrame:
        """Add ``SHUFFLE_BUCKET_COLUMN`` to each row."""
        week = week_start(col("observation_time"))
        num_buckets = lit(1)
        if self.per_week:
            week_starts = lit(list(self.per_week)).cast("array<date>")
            bucket_counts = lit(list(self.per_week.values()))
            num_buckets = coalesce(
                try_element_at(map_from_arrays(week_starts, bucket_counts), week),
                num_buckets,
            )
        return hourly_df.withColumn(
            SHUFFLE_BUCKET_COLUMN,
            F.hash(week, pmod(xxhash64(col("city_id").cast("bigint")), num_buckets)),
        )

    def deal(self, hourly_df: DataFrame) -> DataFrame:
        """Repartition by ``SHUFFLE_BUCKET_COLUMN``, which downstream joins and windows must include in their keys."""
        return self.mark(hourly_df).repartition(SHUFFLE_BUCKET_COLUMN)


@contextmanager
def joining_in_lanes(spark: SparkSession) -> Iterator[None]:
    """Temporarily let joins reuse partitioning on a subset of their join keys. Results are unaffected."""
    previous_value = spark.conf.get(_SHUFFLE_BY_ALL_KEYS)
    spark.conf.set(_SHUFFLE_BY_ALL_KEYS, "false")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_BY_ALL_KEYS, previous_value)
