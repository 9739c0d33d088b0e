"""Upsert batches of flattened updates into the raw tables with last-write-wins semantics."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from hazeline.operators.lookup import fits_broadcast, skew_safe_join
from hazeline.operators.ranking import last_n_per_key
from hazeline.session import run_concurrently
from hazeline.sources.feeds import Feed
from hazeline.sources.folders import ScratchSpace, scratch_space
from hazeline.sources.merge import INCOMING_FLAG, upsert
from hazeline.sources.tables import AIR_QUALITY_HOURLY, CITIES, HOUR_KEY, Table
from hazeline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def validate_updates(
    updates: DataFrame, cities: DataFrame, table: Table, scratch: ScratchSpace
) -> DataFrame:
    """Add a ``rejection`` column naming the violated key or city constraint of ``table``, or null if valid.

    If the cities are too large to broadcast, an anti join on the batch's distinct city ids finds the few
    unknown ones, which avoids shuffling the updates themselves by city.
    """
    lookup_df = cities.select("city_id")
    is_matched = isnotnull("_listed")
    if fits_broadcast(lookup_df):
        is_unknown = isnotnull("city_id") & ~is_matched
    else:
        lookup_df = scratch.save(
            updates.select("city_id").distinct().join(lookup_df, "city_id", "left_anti")
        )
        is_unknown = is_matched

    key_violations = []
    for column in table.key:
        is_empty = (
            (col(column) == "") if table.types[column] == "string" else lit(False)
        )
        key_violations.append(when(isnull(column) | is_empty, f"missing {column}"))
    joined_df = skew_safe_join(
        updates, lookup_df.withColumn("_listed", lit(True)), "city_id", ["update_id"]
    )
    return joined_df.select(
        *updates.columns,
        coalesce(*key_violations, when(is_unknown, "unknown city")).alias("rejection"),
    )


def deduplicate_updates(validated_df: DataFrame, table: Table) -> DataFrame:
    """Keep the latest valid update per key and one copy of each rejected update."""
    keyed_df = validated_df.withColumn(
        "_apart", when(isnotnull("rejection"), col("update_id"))
    )
    return last_n_per_key(
        keyed_df, [*table.key, "_apart"], ["ingested_at", "update_id"]
    ).drop("_apart")


def get_quarantine_table(feed: Feed) -> Table:
    """Return the table that stores a feed's rejected updates in full, for reprocessing once the cause is fixed."""
    types = {**feed.updates.types, "rejection": "string"}
    return Table(
        f"rejected_{feed.updates.name}",
        types,
        ("ingested_at", "update_id"),
        "ingested_at",
    )


def merge_updates(
    warehouse: Warehouse, feed: Feed, updates: DataFrame, streamed: bool = False
) -> dict[str, int]:
    """Upsert a batch of updates into a feed's table, quarantine rejected rows and return their counts by reason.

    The latest update per key, by poll time and then arrival order, overwrites the stored row even if that
    row is newer. With ``streamed``, batches are treated as micro-batches of one stream: a row written by an
    earlier micro-batch is only overwritten by a later update. Validation and deduplication run once per batch.
    """
    with scratch_space(warehouse.spark) as scratch:
        validated_df = validate_updates(
            updates, warehouse.read(CITIES), feed.table, scratch
        )
        deduplicated_df = scratch.save(deduplicate_updates(validated_df, feed.table))
        rejected_df = deduplicated_df.filter("rejection IS NOT NULL")
        valid_df = (
            deduplicated_df.filter("rejection IS NULL")
            .drop("rejection")
            .withColumn("source", lit(feed.source))
        )
        precedence = [INCOMING_FLAG]
        if streamed:
            valid_df = valid_df.withColumnRenamed("update_id", "streamed_update_id")
            precedence = [
                isnotnull("streamed_update_id"),
                "ingested_at",
                "streamed_update_id",
            ]
        rejection_counts, *_ = run_concurrently(
            warehouse.spark,
            lambda: dict(rejected_df.groupBy("rejection").count().collect()),
            lambda: upsert(warehouse, feed.table, valid_df, precedence, reduced=True),
            lambda: upsert(warehouse, get_quarantine_table(feed), rejected_df),
        )
    if rejection_counts:
        log.warning(
            "updates were not merged but kept in %s: %s",
            get_quarantine_table(feed).name,
            rejection_counts,
        )
    return rejection_counts


def merge_deliveries(
    warehouse: Warehouse,
    updates_by_feed: Mapping[Feed, DataFrame],
    streamed: bool = False,
) -> DataFrame:
    """Merge several feeds' updates concurrently and return the affected city-hour keys."""
    merge_tasks = [
        partial(merge_updates, warehouse, feed, df, streamed)
        for feed, df in updates_by_feed.items()
    ]
    run_concurrently(warehouse.spark, *merge_tasks)
    key_dfs = [
        df.select(*HOUR_KEY) for feed, df in updates_by_feed.items() if feed.is_hourly
    ]
    affected_keys_df = reduce(
        DataFrame.union,
        key_dfs,
        warehouse.read(AIR_QUALITY_HOURLY, ()).select(*HOUR_KEY),
    )
    city_ids_df = warehouse.read(CITIES).select("city_id")
    return skew_safe_join(
        affected_keys_df.dropna().distinct(),
        city_ids_df,
        "city_id",
        ["observation_time"],
        "left_semi",
    )
