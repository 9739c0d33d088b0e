"""Streaming jobs that merge flat update records into the raw tables and refresh the derived tables."""

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from hazeline.ingest.updates import merge_deliveries, merge_updates
from hazeline.marts.build import write_marts
from hazeline.marts.refresh import Revision, refresh_marts
from hazeline.marts.risk import filter_known_cities
from hazeline.marts.rolling import with_anomaly_scores
from hazeline.marts.tables import ANOMALIES, CITY_ALERTS
from hazeline.operators.series import profile_city_series
from hazeline.sources.feeds import AIR_QUALITY, ALERTS, FEEDS, Feed
from hazeline.sources.folders import scratch_space
from hazeline.sources.tables import CITIES, HOUR_KEY, Table
from hazeline.sources.warehouse import Warehouse
from hazeline.streaming.inbox import Clock, Inbox, utc_now

SPIKES = Table(
    "live_aqi_spikes",
    ANOMALIES.types_of(
        *HOUR_KEY, "us_aqi", "rolling_avg_aqi_24h", "rolling_std_aqi_24h", "aqi_z_score"
    ),
    key=HOUR_KEY,
    partitioned_on="observation_time",
)


def stream_updates(warehouse: Warehouse, inbox: Inbox, feed: Feed) -> StreamingQuery:
    """Merge one feed's updates into its raw table as they arrive, quarantining rejected records."""
    updates = inbox.read(feed.updates)
    return inbox.start(
        updates, lambda batch: merge_updates(warehouse, feed, batch, streamed=True)
    )


def stream_marts(
    warehouse: Warehouse, inbox: Inbox, clock: Clock = utc_now
) -> StreamingQuery:
    """Merge updates from all feeds and refresh all eight marts after each micro-batch.

    The three sources share one query so that each mart has a single writer. Alerts still expire while it is idle.
    """
    feed_streams = [
        inbox.read(feed.updates).select(struct("*").alias(feed.source))
        for feed in FEEDS
    ]
    updates = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feed_streams
    )

    def process_batch(batch: DataFrame, as_of: datetime) -> None:
        with scratch_space(warehouse.spark) as scratch:
            staged_df = scratch.save(batch)
            updates_by_feed = {
                feed: staged_df.select(f"{feed.source}.*").dropna(subset="update_id")
                for feed in FEEDS
            }
            refresh_marts(
                warehouse,
                merge_deliveries(warehouse, updates_by_feed, streamed=True),
                as_of,
            )

    return inbox.start_ticking(
        updates, _make_batch_handler(warehouse, clock, process_batch)
    )


def stream_city_alerts(
    warehouse: Warehouse, inbox: Inbox, clock: Clock = utc_now
) -> StreamingQuery:
    """Merge alert updates and rewrite the alert mart on every trigger with new updates or a new as-of time."""

    def process_batch(batch: DataFrame, as_of: datetime) -> None:
        merge_updates(warehouse, ALERTS, batch, streamed=True)
        write_marts(warehouse, as_of, [CITY_ALERTS])

    return inbox.start_ticking(
        inbox.read(ALERTS.updates), _make_batch_handler(warehouse, clock, process_batch)
    )


def _make_batch_handler(
    warehouse: Warehouse,
    clock: Clock,
    process_batch: Callable[[DataFrame, datetime], None],
) -> Callable[[DataFrame], None]:
    """Return a handler that processes each micro-batch as of ``clock()``. Empty batches only expire alerts."""
    last_modeled_at = None

    def on_trigger(batch: DataFrame) -> None:
        nonlocal last_modeled_at
        now = clock()
        if not batch.isEmpty():
            process_batch(batch, now)
        elif now != last_modeled_at:
            write_marts(warehouse, now, [CITY_ALERTS])
        last_modeled_at = now

    return on_trigger


def stream_spikes(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Merge air quality updates and maintain the AQI spikes table, deleting spikes invalidated by a revision."""

    def process_batch(batch: DataFrame) -> None:
        changes = merge_deliveries(warehouse, {AIR_QUALITY: batch}, streamed=True)
        if not warehouse.holds(SPIKES):
            write_spikes(warehouse)
            return
        with scratch_space(warehouse.spark) as scratch:
            revision = Revision.of(warehouse, changes, scratch)
            revision.apply(SPIKES, _detect_spikes(revision.needed(AIR_QUALITY.table)))

    return inbox.start(inbox.read(AIR_QUALITY.updates), process_batch)


def write_spikes(warehouse: Warehouse) -> DataFrame:
    """Rebuild the AQI spikes table from the full stored history."""
    spikes = _detect_spikes(warehouse.read(AIR_QUALITY.table))
    return warehouse.replace(
        SPIKES, filter_known_cities(spikes, warehouse.read(CITIES))
    )


def _detect_spikes(air_df: DataFrame) -> DataFrame:
    return (
        with_anomaly_scores(air_df, profile_city_series(air_df))
        .filter("is_aqi_anomaly")
        .select(SPIKES.columns)
    )
