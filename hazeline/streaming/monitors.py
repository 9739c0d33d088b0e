"""Streaming monitors that need no stored history: latest AQI per city and feed update volume."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    expr,
    isnull,
    shiftright,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.bands import aqi_category
from hazeline.marts.risk import get_latest_readings
from hazeline.marts.tables import HOURLY_RISK
from hazeline.quality.monitors import REFRESH_INTERVAL, union_sources
from hazeline.sources.feeds import AIR_QUALITY, HOURLY_FEEDS
from hazeline.sources.merge import replace_by_key, upsert
from hazeline.sources.tables import CITIES, HOUR_KEY, TIMESTAMP_TYPE, Table
from hazeline.sources.warehouse import Warehouse, weeks_of
from hazeline.streaming.inbox import Inbox

AQI_BOARD = Table(
    "live_aqi_board",
    {
        **HOURLY_RISK.types_of(
            "city_id", "city_name", "observation_time", "us_aqi", "aqi_category"
        ),
        "ingested_at": TIMESTAMP_TYPE,
    },
    key=("city_id",),
    partitioned_on="observation_time",
)
# State table with the current version of every streamed reading, since any of them may become a city's latest AQI.
_AQI_HOURS = Table(
    "stream_aqi_hours",
    AIR_QUALITY.updates.types_of(*HOUR_KEY, "us_aqi", "ingested_at", "update_id"),
    key=HOUR_KEY,
    partitioned_on="observation_time",
)

_WINDOW_TYPES = {"source": "string", "window_start": TIMESTAMP_TYPE}
_TIME_BOUND_TYPES = {
    "earliest_observation_time": TIMESTAMP_TYPE,
    "latest_observation_time": TIMESTAMP_TYPE,
    "latest_ingested_at": TIMESTAMP_TYPE,
}
UPDATE_VOLUME = Table(
    "live_update_volume",
    {
        **_WINDOW_TYPES,
        "row_count": "bigint",
        "missing_observation_time_count": "bigint",
        **_TIME_BOUND_TYPES,
    },
    key=tuple(_WINDOW_TYPES),
    partitioned_on="window_start",
)
# Deduplication bitmaps of the update IDs counted so far. Each row covers the 64 IDs starting at 64 * word.
_SEEN_UPDATES = Table(
    "stream_seen_updates",
    {
        **_WINDOW_TYPES,
        "word": "bigint",
        "seen": "bigint",
        "seen_without_time": "bigint",
        **_TIME_BOUND_TYPES,
    },
    key=("word", *_WINDOW_TYPES),
    partitioned_on="window_start",
)


def stream_aqi_board(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Maintain the AQI board: the latest streamed reading with a non-null AQI for each known city."""
    return inbox.start(
        inbox.read(AIR_QUALITY.updates).select(_AQI_HOURS.columns),
        partial(_update_board, warehouse),
    )


def stream_update_volume(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Track row counts and time ranges of both hourly feeds per refresh window, deduplicated by update ID."""
    feed_streams = {feed.source: inbox.read(feed.updates) for feed in HOURLY_FEEDS}
    bitmask = expr("shiftleft(1L, int(update_id & 63))")
    bitmaps_df = union_sources(
        feed_streams, "update_id", "observation_time", "ingested_at"
    ).select(
        "source",
        window(
            "ingested_at", f"{REFRESH_INTERVAL.total_seconds():.0f} seconds"
        ).start.alias("window_start"),
        shiftright("update_id", 6).alias("word"),
        bitmask.alias("seen"),
        when(isnull("observation_time"), bitmask)
        .otherwise(0)
        .alias("seen_without_time"),
        col("observation_time").alias("earliest_observation_time"),
        col("observation_time").alias("latest_observation_time"),
        col("ingested_at").alias("latest_ingested_at"),
    )
    return inbox.start(bitmaps_df, partial(_update_volume, warehouse))


def _update_board(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert a micro-batch into the state table and recompute the latest reading for the affected cities.

    A city's latest reading is either on the board or in the batch, so only those weekly partitions are
    read. The full history is scanned only for cities whose reading on the board was updated to a null AQI.
    """
    updates = batch.dropna(subset=list(HOUR_KEY))
    upsert(warehouse, _AQI_HOURS, updates, ["ingested_at", "update_id"])

    affected_cities = updates.select("city_id").distinct()
    readings = warehouse.read(_AQI_HOURS)
    if warehouse.holds(AQI_BOARD):
        board_keys = (
            warehouse.read(AQI_BOARD)
            .join(affected_cities, "city_id", "left_semi")
            .select(*HOUR_KEY)
        )
        pruned = warehouse.read(
            _AQI_HOURS,
            weeks_of(board_keys.union(updates.select(*HOUR_KEY)), "observation_time"),
        )
        nulled = pruned.filter("us_aqi IS NULL").join(
            board_keys, list(HOUR_KEY), "left_semi"
        )
        readings = (
            pruned
            if nulled.isEmpty()
            else pruned.unionByName(readings.join(nulled, "city_id", "left_semi"))
        )
        readings = readings.join(affected_cities, "city_id", "left_semi")
    latest_df = get_latest_readings(readings).join(warehouse.read(CITIES), "city_id")
    board_df = latest_df.withColumn("aqi_category", aqi_category(col("us_aqi"))).select(
        AQI_BOARD.columns
    )
    replace_by_key(warehouse, AQI_BOARD, affected_cities, board_df)


def _update_volume(warehouse: Warehouse, marks: DataFrame) -> None:
    """Merge a micro-batch into the stored bitmaps and recount the affected weeks. Bitwise OR makes this idempotent."""
    min_max_aggs = [
        (F.min if name.startswith("earliest") else F.max)(name).alias(name)
        for name in _TIME_BOUND_TYPES
    ]
    bitmap_aggs = [bit_or(name).alias(name) for name in ("seen", "seen_without_time")]
    weeks = weeks_of(marks, "window_start")

    def merge_bitmaps(existing_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(marks)
            .groupBy(*_SEEN_UPDATES.key)
            .agg(*bitmap_aggs, *min_max_aggs)
        )

    warehouse.rewrite(_SEEN_UPDATES, lambda: weeks, merge_bitmaps)
    by_window = warehouse.read(_SEEN_UPDATES, weeks).groupBy(*_WINDOW_TYPES)
    volume_df = by_window.agg(
        F.sum(bit_count("seen")).alias("row_count"),
        F.sum(bit_count("seen_without_time")).alias("missing_observation_time_count"),
        *min_max_aggs,
    )
    warehouse.rewrite(UPDATE_VOLUME, lambda: weeks, lambda _: volume_df)
