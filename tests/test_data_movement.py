"""Tests for broadcasts and shuffles in write jobs. All readings and response bodies are synthetic."""

import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from hazeline.ingest.cycles import load_new_runs
from hazeline.ingest.load import load_responses
from hazeline.ingest.updates import merge_updates
from hazeline.marts.build import ROLLING_METRICS, write_marts
from hazeline.marts.live import LiveMarts
from hazeline.marts.refresh import refresh_marts
from hazeline.marts.tables import ANOMALIES, HOURLY_RISK
from hazeline.sources.feeds import AIR_QUALITY
from hazeline.sources.merge import upsert
from hazeline.sources.tables import AIR_QUALITY_HOURLY as AIR
from hazeline.sources.tables import FEED_RESPONSES
from hazeline.sources.warehouse import Warehouse
from tests.support import (
    air,
    assert_same_rows,
    city,
    make_df,
    hour,
    make_hourly_body,
    response,
    update,
    values,
    weather,
    write_tables,
)

# One hour offset in each of six weekly partitions.
OFFSETS = range(0, 1000, 168)


@pytest.fixture
def warehouse(spark, tmp_path):
    tables = {
        "cities": [city(1), city(2)],
        "air_quality_hourly": [
            air(city_id, offset, 10) for city_id in (1, 2) for offset in OFFSETS
        ],
        "weather_hourly": [weather(1, offset, rain=1) for offset in OFFSETS],
    }
    return Warehouse.branch(spark, write_tables(tmp_path, **tables))


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every Parquet write, keyed by table name."""
    plans_by_table = defaultdict(list)
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, *args, **kwargs):
        plans_by_table[Path(path).stem].append(
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans_by_table


def shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def answers(spark, offsets, *aqi_values: int):
    """Build feed responses with one run per AQI value, each reporting it for city 1 at the given hour offsets."""
    bodies = [
        make_hourly_body(offsets, us_aqi=[value] * len(offsets)) for value in aqi_values
    ]
    return make_df(
        spark,
        FEED_RESPONSES,
        [response(n, n, "air_quality", 1, body) for n, body in enumerate(bodies)],
    )


def test_large_hourly_input_is_not_broadcast_despite_small_files(
    spark, warehouse, plans, request
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "30k")
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    )
    load_new_runs(warehouse, answers(spark, range(1000), 20))
    load_new_runs(warehouse, answers(spark, range(2000), 20, 30))
    all_plans = "".join(plan for table_plans in plans.values() for plan in table_plans)
    assert not re.findall(r"BroadcastHashJoin \[city_id\S+ observation_time", all_plans)
    assert values(warehouse.read(AIR), "us_aqi") == [10] * 6 + [30] * 2000


def test_build_shuffles_each_input_once_and_never_shuffles_output(warehouse, plans):
    write_marts(warehouse, hour(0), [HOURLY_RISK, ANOMALIES])
    assert [
        shuffles(plans[table.name][0])
        for table in (HOURLY_RISK, ROLLING_METRICS, ANOMALIES)
    ] == [2, 1, 0]


def test_build_with_many_buckets_per_week_and_no_broadcast_matches_live_mart(
    spark, awkward_dir, nothing_is_small, plans, monkeypatch
):
    monkeypatch.setattr("hazeline.sources.lanes.ROWS_PER_LANE", 20)
    warehouse = Warehouse.branch(spark, awkward_dir)
    write_marts(warehouse, hour(0), [HOURLY_RISK])
    assert shuffles(plans[HOURLY_RISK.name][0].partition("LeftOuter")[0]) == 0
    assert_same_rows(
        warehouse.read(HOURLY_RISK), LiveMarts(warehouse.read).hourly_risk()
    )


def test_multi_week_refresh_writes_marts_without_shuffle(spark, warehouse, plans):
    marts = [HOURLY_RISK, ANOMALIES]
    revised_df = make_df(spark, AIR, [air(1, offset, 20) for offset in OFFSETS])
    write_marts(warehouse, hour(0), marts)
    upsert(warehouse, AIR, revised_df)
    refresh_marts(warehouse, revised_df, hour(0), marts)
    for mart in marts:
        assert shuffles(plans[mart.name][1]) == 0
        assert values(warehouse.read(mart), "us_aqi") == [10] * 6 + [20] * 6


def test_load_shuffles_existing_hourly_rows_once(spark, warehouse, plans):
    load_responses(warehouse, answers(spark, OFFSETS, 20, 30))
    assert list(map(shuffles, plans[AIR.name])) == [1]
    assert values(warehouse.read(AIR), "us_aqi") == [10] * 6 + [30] * 6


def test_each_micro_batch_shuffles_existing_hourly_rows_once(spark, warehouse, plans):
    for ingest_offset, us_aqi in ((9, 30), (8, 20)):
        updates = [
            update(ingest_offset + offset, ingest_offset, air(1, offset, us_aqi))
            for offset in OFFSETS
        ]
        merge_updates(
            warehouse,
            AIR_QUALITY,
            make_df(spark, AIR_QUALITY.updates, updates),
            streamed=True,
        )
    assert list(map(shuffles, plans[AIR.name])) == [1, 1]
    assert values(warehouse.read(AIR), "us_aqi") == [10] * 6 + [30] * 6


def test_large_batch_is_not_rebalanced_before_write(
    spark, warehouse, plans, nothing_is_small
):
    load_new_runs(warehouse, answers(spark, OFFSETS, 20, 30))
    for table_name in (
        AIR.name,
        f"stream_candidate_{AIR.name}",
        "stream_received_responses",
    ):
        assert "REBALANCE" not in plans[table_name][0]
    assert values(warehouse.read(AIR), "us_aqi") == [10] * 6 + [30] * 6

    late_failure = response(9, 1, "air_quality", 2, None, status_code=503)
    load_new_runs(warehouse, make_df(spark, FEED_RESPONSES, [late_failure]))
    assert values(warehouse.read(AIR), "us_aqi") == [10] * 6 + [20] * 6
