"""Streaming results must match batch results regardless of input batching, ordering or interruptions."""

import math
from dataclasses import replace
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hazeline.defaults import DELIVERED_AS_OF
from hazeline.ingest.load import load_responses
from hazeline.ingest.updates import merge_deliveries
from hazeline.marts.build import build_marts
from hazeline.marts.tables import ANOMALIES, CITY_ALERTS, MARTS
from hazeline.sources.feeds import AIR_QUALITY, ALERTS, FEEDS, HOURLY_FEEDS
from hazeline.sources.tables import API_REQUESTS, BASE_TABLES, FEED_RESPONSES
from hazeline.sources.warehouse import Warehouse, read_table
from hazeline.streaming import marts, monitors, responses
from hazeline.streaming.inbox import Inbox, await_idle_batch, stop_gracefully
from tests.support import (
    air,
    make_arrow_table,
    assert_same_rows,
    city,
    run_reference_sql,
    hour,
    make_hourly_body,
    response,
    update,
    values,
    write_tables,
)

NUM_PARTS = 3

stream_air_quality = partial(marts.stream_updates, feed=AIR_QUALITY)
stream_city_alerts = partial(marts.stream_city_alerts, clock=lambda: DELIVERED_AS_OF)
stream_marts = partial(marts.stream_marts, clock=lambda: DELIVERED_AS_OF)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(
        spark,
        str(tmp_path / "landing"),
        str(tmp_path / "checkpoint"),
        files_per_batch=1,
    )


def write_inbox_file(inbox, table, arrow_table):
    table_dir = Path(inbox.folder, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.fixture
def consume(spark, awkward_dir, inbox, monkeypatch):
    """Stream shuffled tables in parts, restarting after a clean stop and after a failure before a given write."""

    def run_stream(start_stream, tables, crash_before):
        warehouse = Warehouse.branch(spark, awkward_dir)

        def write_input_part(part_index):
            for table in tables:
                rows = pq.read_table(f"{awkward_dir}/{table.name}.parquet")
                indices = Random(1).sample(range(len(rows)), len(rows))
                part_size = math.ceil(len(rows) / NUM_PARTS)
                write_inbox_file(
                    inbox,
                    table,
                    rows.take(indices).slice(part_index * part_size, part_size),
                )

        def inject_failure(original_write):
            def wrapper(self, table, *args, **kwargs):
                if table is crash_before:
                    raise RuntimeError("power cut")
                return original_write(self, table, *args, **kwargs)

            return wrapper

        write_input_part(0)
        start_stream(warehouse, inbox).awaitTermination()
        for part_index in range(1, NUM_PARTS):
            write_input_part(part_index)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            for method_name in ("replace", "rewrite"):
                patch.setattr(
                    Warehouse,
                    method_name,
                    inject_failure(getattr(Warehouse, method_name)),
                )
            start_stream(warehouse, inbox).awaitTermination()
        resumed_query = start_stream(warehouse, inbox)
        resumed_query.awaitTermination()
        assert [progress.batchId for progress in resumed_query.recentProgress] == list(
            range(1, NUM_PARTS)
        )
        return warehouse

    return run_stream


def test_streamed_responses_match_batch_load(spark, awkward_dir, consume):
    streamed = consume(
        responses.stream_responses, [FEED_RESPONSES], crash_before=AIR_QUALITY.table
    )
    batch_loaded = Warehouse.branch(spark, awkward_dir)
    load_responses(batch_loaded, read_table(spark, awkward_dir, FEED_RESPONSES))
    for table in BASE_TABLES:
        assert_same_rows(
            streamed.read(table).drop("request_id"),
            batch_loaded.read(table).drop("request_id"),
        )
    request_ids = values(streamed.read(API_REQUESTS), "request_id")
    assert len(set(request_ids)) == len(request_ids)


def test_streamed_marts_match_full_rebuild(spark, awkward_dir, consume):
    streamed = consume(
        stream_marts, [feed.updates for feed in FEEDS], crash_before=ANOMALIES
    )
    rebuilt = Warehouse.branch(spark, awkward_dir)
    merge_deliveries(
        rebuilt, {feed: read_table(spark, awkward_dir, feed.updates) for feed in FEEDS}
    )
    build_marts(rebuilt, DELIVERED_AS_OF)
    for table in (*BASE_TABLES, *MARTS):
        assert_same_rows(streamed.read(table), rebuilt.read(table))


@pytest.mark.parametrize(
    ("name", "start", "feeds", "result"),
    [
        (
            "stream_upsert_air_quality",
            stream_air_quality,
            [AIR_QUALITY],
            AIR_QUALITY.table,
        ),
        ("stream_city_alerts", stream_city_alerts, [ALERTS], CITY_ALERTS),
        ("stream_aqi_anomalies", marts.stream_spikes, [AIR_QUALITY], marts.SPIKES),
        (
            "stream_latest_aqi",
            monitors.stream_aqi_board,
            [AIR_QUALITY],
            monitors.AQI_BOARD,
        ),
        (
            "stream_update_volume",
            monitors.stream_update_volume,
            HOURLY_FEEDS,
            monitors.UPDATE_VOLUME,
        ),
    ],
)
def test_stream_matches_reference_sql(awkward_dir, consume, name, start, feeds, result):
    warehouse = consume(start, [feed.updates for feed in feeds], crash_before=result)
    assert_same_rows(warehouse.read(result), run_reference_sql(awkward_dir, name))


def test_late_failure_rolls_back_run_and_late_retry_restores_it(spark, tmp_path, inbox):
    origin_dir = write_tables(
        tmp_path / "origin",
        cities=[city(1), city(2)],
        air_quality_hourly=[air(1, 0, 10)],
    )
    warehouse = Warehouse.branch(spark, origin_dir)
    steps = [
        (
            response(
                1, 1, "air_quality", 1, make_hourly_body([0, 500], us_aqi=[50, 60])
            ),
            [50, 60],
            1,
        ),
        (response(2, 1, "weather", 2, None, status_code=None), [10], 0),
        (response(3, 1, "weather", 2, "{}", attempt=2), [50, 60], 2),
    ]
    for response_row, expected_aqi, expected_request_count in steps:
        write_inbox_file(
            inbox, FEED_RESPONSES, make_arrow_table(FEED_RESPONSES, [response_row])
        )
        responses.stream_responses(warehouse, inbox).awaitTermination()
        assert values(warehouse.read(AIR_QUALITY.table), "us_aqi") == expected_aqi
        assert warehouse.read(API_REQUESTS).count() == expected_request_count


@pytest.mark.parametrize("start", [marts.stream_city_alerts, marts.stream_marts])
def test_alert_expires_while_stream_is_idle(spark, tmp_path, inbox, start):
    alerts = [
        {"alert_id": "A", "city_id": 1, "expires_at": hour(5)},
        {"alert_id": "B", "city_id": 1},
    ]
    warehouse = Warehouse.branch(
        spark,
        write_tables(tmp_path / "origin", cities=[city(1)], weather_alerts=alerts),
    )
    now = hour(4)
    query = start(warehouse, replace(inbox, interval="500 milliseconds"), lambda: now)
    try:
        for now, active_count in ((hour(4), 2), (hour(5), 1)):
            await_idle_batch(query)
            assert values(
                warehouse.read(CITY_ALERTS), "modeled_at", "active_alert_count"
            ) == [(now, active_count)]
    finally:
        stop_gracefully(query)


def test_stream_continues_with_new_landing_dir_and_checkpoint(spark, tmp_path):
    warehouse = Warehouse.branch(
        spark, write_tables(tmp_path / "origin", cities=[city(1)])
    )
    monthly_updates = [
        [update(1, 5, air(1, 0, 50))],
        [update(2, 4, air(1, 0, 40)), update(3, 6, air(1, 1, 60))],
    ]
    for month, updates in enumerate(monthly_updates):
        inbox = Inbox(
            spark, f"{tmp_path}/landing-{month}", f"{tmp_path}/checkpoint-{month}"
        )
        write_inbox_file(
            inbox, AIR_QUALITY.updates, make_arrow_table(AIR_QUALITY.updates, updates)
        )
        stream_air_quality(warehouse, inbox).awaitTermination()
    assert values(warehouse.read(AIR_QUALITY.table), "us_aqi") == [50, 60]


def test_aqi_board_falls_back_to_much_older_observation(spark, tmp_path, inbox):
    warehouse = Warehouse.branch(
        spark, write_tables(tmp_path / "origin", cities=[city(1)])
    )
    steps = [
        ([update(1, 5, air(1, -900, 10)), update(2, 5, air(1, 0, 120))], [hour(0)]),
        ([update(3, 6, air(1, 0, None)), update(4, 4, air(1, 0, 99))], [hour(-900)]),
        ([update(5, 7, air(1, -900, None))], []),
    ]
    for updates, expected_times in steps:
        write_inbox_file(
            inbox, AIR_QUALITY.updates, make_arrow_table(AIR_QUALITY.updates, updates)
        )
        monitors.stream_aqi_board(warehouse, inbox).awaitTermination()
        assert (
            values(warehouse.read(monitors.AQI_BOARD), "observation_time")
            == expected_times
        )
