"""Operators on half-open time intervals: merging overlapping or adjacent ones, and aggregating the rows in each."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from hazeline.operators.series import Series
from hazeline.sources.folders import checkpoint_rows

#: Maps each column to an aggregate function that can also merge its own partial results, such as sum or max.
Aggregators = Mapping[str, Callable[[str], Column]]

# Sentinel timestamps for an unbounded start and an unbounded end.
_LONG_AGO = "TIMESTAMP_NTZ '-9999-01-01 00:00:00'"
_NEVER = "TIMESTAMP_NTZ '19999-01-01 00:00:00'"
# Number of children (slots or smaller blocks) per block of the segment tree. Must be even.
_FAN_OUT = 16


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    aggregators: Aggregators,
) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals, transitively, into one row.

    An interval begins a new group if it starts after all preceding intervals have ended (gaps and islands).
    """
    agg_exprs = _build_agg_exprs({end_col: F.max, **aggregators})
    series = Series.measure(intervals, [key], [start_col])
    max_end_df = series.accumulate(
        intervals.groupBy(key, start_col).agg(*agg_exprs), F.max, end_col, "_reached"
    )
    group_start = when(
        isnull("_reached") | (col(start_col) > col("_reached")), col(start_col)
    )
    labelled_df = series.accumulate(
        max_end_df.withColumn("_opening", group_start),
        F.max,
        "_opening",
        "_last_opening",
    )
    return labelled_df.groupBy(
        key, coalesce("_opening", "_last_opening").alias(start_col)
    ).agg(*agg_exprs)


def aggregate_within_intervals(
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    points: DataFrame,
    time_col: str,
    key: str,
    aggregators: Aggregators,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add to each interval the aggregates of its key's points with ``start_col <= time_col < end_col``.

    Intervals must be distinct rows. A null bound means unbounded, and an interval without points gets nulls.
    ``outline`` is an optional, cheaper source of the points' keys and timestamps.

    A range join would pair every interval of a key with every point of that key. Instead, each key's interval
    bounds split time into numbered slots, and the points are pre-aggregated per slot and into nested blocks
    of slots (a segment tree). Each interval is a range of slots, decomposed into the largest blocks that fit,
    so it joins to only a few rows however many points it covers.
    """
    keyed_df = intervals.filter(isnotnull(key))
    bounded_df = keyed_df.withColumns(
        {
            "_from": coalesce(start_col, expr(_LONG_AGO)),
            "_to": coalesce(end_col, expr(_NEVER)),
        }
    )
    bounds = bounded_df.select(
        key, explode(array("_from", "_to")).alias(time_col)
    ).distinct()
    slots = checkpoint_rows(
        _aggregate_into_slots(
            bounds, points, points if outline is None else outline, aggregators
        )
    )
    max_slot = slots.agg(F.max("_slot")).first()[0] or 1
    block_sizes = [
        _FAN_OUT**level
        for level in range(max_slot.bit_length())
        if _FAN_OUT**level <= max_slot
    ]

    for bound in ("_from", "_to"):
        slot_lookup = slots.selectExpr(
            key, f"{time_col} AS {bound}", f"_slot AS {bound}_slot"
        )
        bounded_df = bounded_df.join(slot_lookup, [key, bound], "left")
    interval_blocks = bounded_df.withColumn(
        "_block",
        explode_outer(
            _covering_blocks(col("_from_slot"), col("_to_slot"), block_sizes)
        ),
    )

    enclosing_block_ids = array(
        *[_block_id(_align_to_block(col("_slot"), size), size) for size in block_sizes]
    )
    block_aggs = (
        slots.withColumn("_block", explode(enclosing_block_ids))
        .groupBy(key, "_block")
        .agg(*_build_agg_exprs(aggregators))
    )
    aggregated_df = (
        interval_blocks.join(block_aggs.hint("merge"), [key, "_block"], "left")
        .groupBy(intervals.columns)
        .agg(*_build_agg_exprs(aggregators))
    )
    return aggregated_df.unionByName(
        intervals.filter(isnull(key)), allowMissingColumns=True
    )


def _aggregate_into_slots(
    bounds: DataFrame, points: DataFrame, outline: DataFrame, aggregators: Aggregators
) -> DataFrame:
    """Number each key's bounds in order, and aggregate the points from each bound up to the next."""
    key, time_col = bounds.columns

    def union_with_bounds(df: DataFrame) -> DataFrame:
        bound_events = bounds.withColumn("_is_point", lit(0))
        point_events = df.withColumn("_is_point", lit(1))
        return bound_events.unionByName(point_events, allowMissingColumns=True).dropna(
            subset=[key, time_col]
        )

    series = Series.measure(
        union_with_bounds(outline.select(key, time_col)), [key], [time_col, "_is_point"]
    )
    events = union_with_bounds(points.select(key, time_col, *aggregators)).withColumn(
        "_is_bound", 1 - col("_is_point")
    )
    counted_df = series.accumulate(events, F.sum, "_is_bound", "_bounds_before")
    slot = (zeroifnull("_bounds_before") + col("_is_bound")).alias("_slot")
    return counted_df.groupBy(key, slot).agg(
        F.min(time_col).alias(time_col), *_build_agg_exprs(aggregators)
    )


def _covering_blocks(
    start_slot: Column, end_slot: Column, block_sizes: Sequence[int]
) -> Column:
    """Return the ids of the maximal blocks contained in the slot range ``[start_slot, end_slot)``."""

    def build_block_ids(start: Column, end: Column, size: int) -> Column:
        ids = sequence(
            _block_id(start, size), _block_id(end - size, size), lit(2 * size)
        )
        return when(start < end, ids).otherwise(array())

    id_arrays = []
    for size in block_sizes:
        start, end = -_align_to_block(-start_slot, size), _align_to_block(
            end_slot, size
        )
        parent_start = least(end, -_align_to_block(-start_slot, size * _FAN_OUT))
        parent_end = greatest(parent_start, _align_to_block(end_slot, size * _FAN_OUT))
        id_arrays += [
            build_block_ids(start, parent_start, size),
            build_block_ids(parent_end, end, size),
        ]
    return concat(*id_arrays)


def _align_to_block(slot: Column, size: int) -> Column:
    """Round ``slot`` down to the start of its block of ``size`` slots."""
    return slot - pmod(slot, size)


def _block_id(start: Column, size: int) -> Column:
    """Return twice the block's midpoint, which is unique across all block positions and sizes."""
    return 2 * start + size


def _build_agg_exprs(aggregators: Aggregators) -> list[Column]:
    return [agg_func(column).alias(column) for column, agg_func in aggregators.items()]
