"""Rolling statistics computed from exact integer sums.

Measures have four decimal places, so they can be represented as fixed-point integers scaled by 10,000.
Integer sums ensure that a constant series has a standard deviation of exactly 0, that values exactly on
a threshold are classified correctly, and that results do not depend on partitioning.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

FIXED_POINT_SCALE = 10_000
_WIDE_DECIMAL_TYPE = "decimal(38,0)"


class SpikeStats(NamedTuple):
    """Statistics comparing a value with its historical baseline."""

    mean: Column
    deviation: Column
    z_score: Column
    is_flagged: Column


def ticks(measure: str) -> Column:
    """Convert a measure to a fixed-point integer scaled by ``FIXED_POINT_SCALE``."""
    return (col(measure) * FIXED_POINT_SCALE).cast("bigint")


def rolling_mean(scaled_value: Column, window: WindowSpec) -> Column:
    """Compute the mean over a window in the measure's original unit, rounding only once; null if it is empty."""
    return try_divide(
        F.sum(scaled_value).over(window),
        count(scaled_value).over(window) * FIXED_POINT_SCALE,
    )


def window_moments(
    scaled_value: Column, preceding_window: WindowSpec, expired_window: WindowSpec
) -> Column:
    """Compute the count, sum and sum of squares of values in ``preceding_window`` but not ``expired_window``.

    Both frames start at UNBOUNDED PRECEDING. Spark aggregates such frames incrementally, whereas it
    would recompute a sliding frame for every row.
    """
    square = scaled_value.cast("decimal(13,0)") * scaled_value.cast("decimal(13,0)")
    aggregates = {
        "n": count(scaled_value),
        "total": F.sum(scaled_value),
        "squares": F.sum(square),
    }
    return struct(
        *[
            (
                aggregate.over(preceding_window)
                - coalesce(aggregate.over(expired_window), lit(0))
            ).alias(name)
            for name, aggregate in aggregates.items()
        ]
    )


def detect_spike(scaled_value: Column, moments: Column, threshold: float) -> SpikeStats:
    """Detect a spike by comparing a value with the :func:`window_moments` of its history.

    Uses the sample standard deviation. The z-score is null unless the deviation is above 0, and the flag
    is set when the exact z-score is at least ``threshold``, which must be positive.
    """
    n, total = moments["n"], moments["total"]
    z_numerator = n * scaled_value - total
    variance_numerator = n * moments["squares"] - total.cast(_WIDE_DECIMAL_TYPE) * total
    scaled_stddev = sqrt(try_divide(variance_numerator.cast("double"), n * (n - 1)))
    z_score = try_divide(z_numerator, n * scaled_stddev)

    threshold_sq = Fraction(str(threshold)) ** 2
    meets_threshold = (
        z_numerator.cast(_WIDE_DECIMAL_TYPE)
        * z_numerator
        * (n - 1)
        * threshold_sq.denominator
        >= variance_numerator * n * threshold_sq.numerator
    )
    is_near_threshold = F.abs(z_score - threshold) < 1e-9
    return SpikeStats(
        mean=try_divide(total, n * FIXED_POINT_SCALE),
        deviation=scaled_stddev / FIXED_POINT_SCALE,
        z_score=z_score,
        is_flagged=when(is_near_threshold, meets_threshold)
        .otherwise(z_score >= threshold)
        .eqNullSafe(True),
    )
