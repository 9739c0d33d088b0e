"""Idempotent upserts and key-based replacements for warehouse tables."""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from hazeline.operators.lookup import fits_broadcast_by_count
from hazeline.operators.ranking import last_n_per_key
from hazeline.sources.lanes import SHUFFLE_BUCKET_COLUMN, Lanes
from hazeline.sources.tables import HOUR_KEY, Table
from hazeline.sources.warehouse import Warehouse, weeks_of

#: Flag column for use in ``precedence``: true for incoming rows and null for existing ones.
INCOMING_FLAG = "_incoming"


def upsert(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    precedence: Sequence[Column | str] = (INCOMING_FLAG,),
    weeks: Callable[[], Collection[str]] | None = None,
    reduced: bool = False,
) -> None:
    """Upsert rows into a table, keeping the entire row with the highest ``precedence`` for each key.

    Only the affected weeks are rewritten. Pass ``weeks`` if they can be found more cheaply than by evaluating
    the rows. Set ``reduced`` if the rows are materialized and deduplicated by key. No single city can then skew
    a shuffle bucket, so an hourly table is merged and partitioned by week in a single shuffle.
    """
    use_copartitioning = reduced and table.key == HOUR_KEY

    def merge(existing_df: DataFrame) -> DataFrame:
        versions_df = existing_df.unionByName(
            rows.withColumn(INCOMING_FLAG, lit(True)), allowMissingColumns=True
        )
        if use_copartitioning:
            return last_n_per_key(
                Lanes.measure(versions_df).deal(versions_df),
                [SHUFFLE_BUCKET_COLUMN, *table.key],
                precedence,
            )
        return last_n_per_key(versions_df, table.key, precedence)

    keys = rows.select(*table.key)
    warehouse.rewrite(
        table,
        weeks or partial(_get_affected_weeks, warehouse, table, keys, rows),
        merge,
        not use_copartitioning,
    )


def replace_by_key(
    warehouse: Warehouse,
    table: Table,
    keys: DataFrame,
    rows: DataFrame,
    weeks: Callable[[], Collection[str]] | None = None,
) -> None:
    """Delete the existing rows that match a row of ``keys`` on all its columns, and insert ``rows``.

    City-hour keys that are too large to broadcast are matched in the same shuffle that partitions the rows by week.
    """
    can_broadcast = fits_broadcast_by_count(keys)
    use_copartitioning = not can_broadcast and tuple(keys.columns) == HOUR_KEY

    def replace_rows(existing_df: DataFrame) -> DataFrame:
        if use_copartitioning:
            return _replace_copartitioned(existing_df, keys, rows)
        unmatched_df = existing_df.join(
            keys if can_broadcast else keys.hint("merge"), keys.columns, "left_anti"
        )
        return unmatched_df.unionByName(rows, allowMissingColumns=True)

    warehouse.rewrite(
        table,
        weeks or partial(_get_affected_weeks, warehouse, table, keys, rows),
        replace_rows,
        not use_copartitioning,
    )


def _replace_copartitioned(
    existing_df: DataFrame, keys: DataFrame, rows: DataFrame
) -> DataFrame:
    combined_df = existing_df.unionByName(
        rows.withColumn(INCOMING_FLAG, lit(True)), allowMissingColumns=True
    )
    combined_df = combined_df.unionByName(
        keys.dropna().withColumn("_dropped", lit(True)), allowMissingColumns=True
    )
    is_dropped = F.max("_dropped").over(
        Window.partitionBy(SHUFFLE_BUCKET_COLUMN, *HOUR_KEY)
    )
    flagged_df = (
        Lanes.measure(existing_df, keys)
        .deal(combined_df)
        .withColumn("_dropped", is_dropped)
    )
    return flagged_df.filter(col(INCOMING_FLAG) | isnull("_dropped"))


def _get_affected_weeks(
    warehouse: Warehouse, table: Table, keys: DataFrame, rows: DataFrame
) -> set[str]:
    """Return the weeks that receive incoming rows or contain existing rows matching ``keys``."""
    time_column = table.partitioned_on
    if time_column in keys.columns:
        return weeks_of(keys, time_column)
    matched_df = warehouse.read(table).join(keys.distinct(), keys.columns, "left_semi")
    return weeks_of(
        rows.select(time_column).union(matched_df.select(time_column)), time_column
    )
