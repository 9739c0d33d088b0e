"""Top-N rows per key and global row numbering, without shuffling a whole group to one task."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from hazeline.sources.folders import checkpoint_rows

SortOrder = Sequence[Column | str]

_ID_BUCKETS = 16_384


def first_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int = 1,
    position: str | None = None,
) -> DataFrame:
    """Return each key's first ``n`` rows by ``order_by``, with the row number in the column ``position`` if given.

    Spark applies the limit before the shuffle as well as after it, so however many rows a key has, at
    most ``n`` of them are shuffled from each input partition.
    """
    rank_col = position or "_place"
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= n).drop("_place")


def last_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int = 1
) -> DataFrame:
    """Return each key's top ``n`` rows by ``order_by`` descending, with nulls last."""
    return first_n_per_key(
        df, keys, [desc_nulls_last(column) for column in order_by], n
    )


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Sort all rows by ``order_by``, which should have no ties, and number them consecutively from 1.

    The rows are range-partitioned, sorted and numbered within each partition. Only each partition's row count
    and first id are collected, to compute its offset. The checkpoint fixes the partition boundaries, which
    Spark would otherwise resample each time it evaluates the sort.
    """
    helper_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = checkpoint_rows(df.orderBy(*order_by).withColumns(helper_cols))
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )

    offsets = [0] * (max((stats[0] for stats in partition_stats), default=0) + 1)
    next_row_number = 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_range")
    return sorted_df.withColumn(output_col, col("_serial") + offset).drop(*helper_cols)


def with_surrogate_ids(
    df: DataFrame, keys: Sequence[str], id_col: str, after: int
) -> DataFrame:
    """Assign unique ids greater than ``after``, with small gaps. Rows must be unique on ``keys``.

    Rows are hashed into buckets by key, and each bucket assigns every n-th id. This avoids both a global
    sort and hash-based ids that could collide, and is deterministic across task retries.
    """
    bucketed_df = df.withColumn("_lane", pmod(xxhash64(*keys), lit(_ID_BUCKETS)))
    index_in_bucket = (
        row_number().over(Window.partitionBy("_lane").orderBy(*keys)).cast("bigint") - 1
    )
    return bucketed_df.withColumn(
        id_col, index_in_bucket * _ID_BUCKETS + col("_lane") + (after + 1)
    ).drop("_lane")


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum id in use, or 0 if there is none."""
    return df.agg(F.max(id_col)).first()[0] or 0
