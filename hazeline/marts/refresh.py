"""Incrementally refresh the marts after a delivery, with the same result as a full rebuild.

A revised hour changes its own row and the rolling statistics of the city's next readings, however far apart
they are. Only those days of the affected cities are recomputed, and only their weekly partitions are rewritten.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_get,
    bit_or,
    coalesce,
    col,
    desc,
    expr,
    lit,
    to_date,
    weekday,
    when,
)

from hazeline.marts import risk, rolling, summaries
from hazeline.marts.build import ROLLING_METRICS, write_marts
from hazeline.marts.tables import (
    ANOMALIES,
    BI_TRENDS,
    FORECAST,
    HOURLY_RISK,
    LATEST_RISK,
    MARTS,
)
from hazeline.session import run_concurrently
from hazeline.sources.folders import ScratchSpace, scratch_space
from hazeline.sources.lanes import joining_in_lanes
from hazeline.sources.tables import AIR_QUALITY_HOURLY, CITIES, WEATHER_HOURLY, Table
from hazeline.sources.warehouse import (
    Warehouse,
    should_repartition_by_week,
    week_start,
    weeks_of,
)

# The longest lookback window of any mart, in readings.
_LOOKBACK_ROWS = max(rolling.ANOMALY_LOOKBACK, rolling.LONG_AVERAGE)


@dataclass(frozen=True)
class Revision:
    """The days that a delivery invalidates for each city, and the days needed to recompute them."""

    warehouse: Warehouse
    #: ``city_id``, ``day`` and ``is_stale`` of every needed day.
    days: DataFrame
    #: ``days`` packed into one row per ``city_id`` and ``_week``, with ``_needed`` and ``_stale`` weekday bitmasks.
    calendar: DataFrame
    needed_weeks: Collection[str]
    stale_weeks: Collection[str]

    @classmethod
    def of(
        cls, warehouse: Warehouse, revised_hours: DataFrame, scratch: ScratchSpace
    ) -> "Revision":
        """Compute the refresh scope of revised city hours that are already merged into the raw tables.

        Lookback windows are row-based, so no fixed time range is guaranteed to cover them, and distances between
        days are measured in readings too. A day is stale if it is revised or follows a revised day within the
        lookback. It is needed if it is stale, or precedes a stale day or the end of the series within the lookback.
        The windows run over one row per day, so their partition size is bounded by the date range.
        """
        revised_days = revised_hours.groupBy("city_id", _observation_date()).agg(
            lit(0).alias("readings"), lit(True).alias("revised")
        )
        daily_counts = summaries.count_daily_readings(warehouse)
        days = (
            revised_days.unionByName(
                daily_counts.join(revised_days, "city_id", "left_semi"),
                allowMissingColumns=True,
            )
            .groupBy("city_id", "day")
            .agg(F.sum("readings").alias("readings"), F.max("revised").alias("revised"))
        )

        asc_window, desc_window = (
            Window.partitionBy("city_id").orderBy(order)
            for order in (asc("day"), desc("day"))
        )
        start = col("end") - col("readings")
        end = col("end")
        last_revised_end = F.max(when(col("revised"), end)).over(asc_window)
        next_stale_start = F.min(when(col("is_stale"), start)).over(desc_window)
        flagged_days = (
            days.withColumn("end", F.sum("readings").over(asc_window))
            .withColumn("is_stale", start - last_revised_end < _LOOKBACK_ROWS)
            .withColumn(
                "is_needed",
                coalesce(next_stale_start, F.max(end).over(desc_window)) - end
                < _LOOKBACK_ROWS,
            )
        )
        needed_days = scratch.save(
            flagged_days.filter("is_needed").select("city_id", "day", "is_stale")
        )
        weekday_bit = expr("shiftleft(1, weekday(day))")
        weekday_masks = bit_or(weekday_bit).alias("_needed"), bit_or(
            when(col("is_stale"), weekday_bit)
        ).alias("_stale")
        calendar = scratch.save(
            needed_days.groupBy("city_id", week_start(col("day")).alias("_week")).agg(
                *weekday_masks
            )
        )
        return cls(
            warehouse,
            needed_days,
            calendar,
            weeks_of(needed_days, "day"),
            weeks_of(needed_days.filter("is_stale"), "day"),
        )

    def needed(self, table: Table) -> DataFrame:
        """Read the rows of an hourly table that are needed to recompute the stale days."""
        return self._by_day(
            self.warehouse.read(table, self.needed_weeks), "_needed", "left_semi"
        )

    def apply(self, table: Table, recomputed_df: DataFrame) -> None:
        """Replace the stale days of an hourly table with those in ``recomputed_df``."""

        def replace_stale_rows(existing_df: DataFrame) -> DataFrame:
            updates_df = self._by_day(
                recomputed_df.select(table.columns), "_stale", "left_semi"
            )
            return self._by_day(existing_df, "_stale", "left_anti").unionByName(
                updates_df
            )

        self.warehouse.rewrite(
            table,
            lambda: self.stale_weeks,
            replace_stale_rows,
            should_repartition_by_week(self.stale_weeks),
        )

    def _by_day(self, hourly_df: DataFrame, mask_col: str, how: str) -> DataFrame:
        """Join hourly rows to the days set in ``mask_col``. Each city's week stays co-located, even after a shuffle."""
        masks_df = self.calendar.selectExpr("city_id AS _city", "_week", mask_col)
        same_week = (col("city_id") == col("_city")) & (
            week_start(col("observation_time")) == col("_week")
        )
        return hourly_df.join(
            masks_df,
            same_week & (bit_get(mask_col, weekday("observation_time")) == 1),
            how,
        )


def refresh_marts(
    warehouse: Warehouse,
    revised_hours: DataFrame,
    as_of: datetime,
    marts: Collection[Table] = MARTS,
) -> None:
    """Incrementally update the marts after ``revised_hours`` (city and time pairs) have been merged.

    No hourly row outside the affected weeks is read. The alert mart is fully recomputed, since it changes with
    time even without new data. If any mart is missing, all are rebuilt. The refresh is idempotent, so a failed
    run can be retried.
    """
    if not all(warehouse.holds(mart) for mart in marts):
        write_marts(warehouse, as_of, marts)
        return
    with scratch_space(warehouse.spark) as scratch:
        revision = Revision.of(warehouse, revised_hours, scratch)
        air = revision.needed(AIR_QUALITY_HOURLY)
        weather = revision.needed(WEATHER_HOURLY)
        with joining_in_lanes(warehouse.spark):
            scored_df = scratch.save(
                risk.hourly_risk_by_week(air, weather, warehouse.read(CITIES))
            )
        metrics_df = scratch.save(
            rolling.with_scores_and_forecast(scored_df).select(ROLLING_METRICS.columns)
        )

        def refresh_latest() -> None:
            unchanged_df = warehouse.read(LATEST_RISK).join(
                revision.days, "city_id", "left_anti"
            )
            warehouse.replace(
                LATEST_RISK, unchanged_df.unionByName(risk.latest_city_risk(scored_df))
            )

        incremental_updates = {
            HOURLY_RISK: lambda: revision.apply(HOURLY_RISK, scored_df),
            ANOMALIES: lambda: revision.apply(ANOMALIES, metrics_df),
            FORECAST: lambda: revision.apply(FORECAST, metrics_df),
            BI_TRENDS: lambda: revision.apply(
                BI_TRENDS, risk.bi_hourly_city_trends(scored_df)
            ),
            LATEST_RISK: refresh_latest,
        }
        run_concurrently(
            warehouse.spark,
            *[
                incremental_updates[mart]
                for mart in marts
                if mart in incremental_updates
            ]
        )
    write_marts(
        warehouse, as_of, [mart for mart in marts if mart not in incremental_updates]
    )


def _observation_date() -> Column:
    return to_date("observation_time").alias("day")
