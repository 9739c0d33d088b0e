"""Exact medians of groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor

from hazeline.sources.folders import checkpoint_rows


def compute_exact_summary(
    df: DataFrame, keys: Sequence[str], value_col: str, bin_width: int = 100
) -> DataFrame:
    """Compute ``count``, ``mean``, ``median`` and ``max`` of the non-null values per group of non-null ``keys``.

    Spark's built-in median holds all distinct values of a group in one task's memory. Here equal values
    are counted first, a histogram locates the bin that contains the median, and only that bin is sorted.
    For a ``decimal(12,4)`` measure, the default width limits both the bins per group and the distinct
    values per bin to about a million.
    """
    value_counts = (
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_n"))
    )
    value_counts = checkpoint_rows(value_counts).withColumn(
        "_band", floor(col(value_col).cast("double") / bin_width)
    )

    group_window = Window.partitionBy(*keys)
    histogram = (
        value_counts.groupBy(*keys, "_band")
        .agg(
            F.sum("_n").alias("_n"),
            F.sum(col(value_col) * col("_n")).alias("_sum"),
            F.max(value_col).alias("_max"),
        )
        .select(
            *keys,
            "_band",
            (F.sum("_n").over(group_window.orderBy("_band")) - col("_n")).alias(
                "_below"
            ),
            "_n",
            F.sum("_n").over(group_window).alias("count"),
            F.sum("_sum").over(group_window).alias("_sum"),
            F.max("_max").over(group_window).alias("max"),
        )
    )
    contains_median = "2 * _below <= count AND 2 * (_below + _n) >= count"
    median_bins = histogram.filter(contains_median).drop("_n")

    offset_in_bin = F.sum("_n").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    ) - col("_n")
    ranked_df = value_counts.join(median_bins, [*keys, "_band"]).withColumn(
        "_below", col("_below") + offset_in_bin
    )
    grouped = ranked_df.filter(contains_median).groupBy(*keys, "count", "_sum", "max")
    return grouped.agg(avg(value_col).cast("double").alias("median")).select(
        *keys,
        "count",
        (col("_sum").cast("double") / col("count")).alias("mean"),
        "median",
        "max",
    )
