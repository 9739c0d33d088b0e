"""Tests that small-file compaction preserves rows and skips unfragmented partitions."""

from pathlib import Path

import pytest

from hazeline.ingest.cycles import CYCLES, load_new_runs
from hazeline.sources import compaction
from hazeline.sources.compaction import compact
from hazeline.sources.tables import AIR_QUALITY_HOURLY as AIR
from hazeline.sources.tables import API_REQUESTS, CITIES, FEED_RESPONSES
from hazeline.sources.warehouse import Warehouse
from tests.support import (
    air,
    city,
    make_df,
    make_hourly_body,
    response,
    values,
    write_tables,
)


@pytest.fixture(autouse=True)
def no_spare_files(monkeypatch):
    monkeypatch.setattr(compaction, "SPARE_FILES", 1)


def test_compacts_only_fragmented_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    compact(warehouse, AIR)
    for row in (air(1, -336, 10), air(1, 0, 20), air(2, 0, 30), air(2, 0, 30)):
        warehouse.append(
            AIR,
            make_df(spark, AIR, [row]).selectExpr("*", "city_id AS streamed_update_id"),
        )
    old_files = set(warehouse.read(AIR).inputFiles())
    compact(warehouse, AIR)

    compacted_df = warehouse.read(AIR, lineage=True)
    new_files = set(compacted_df.inputFiles())
    assert values(compacted_df, "us_aqi", "streamed_update_id") == [
        (10, 1),
        (20, 1),
        (30, 2),
        (30, 2),
    ]
    assert len(new_files) == 2 and [
        Path(path).parent.name for path in old_files & new_files
    ] == ["week=2025-10-13"]
    compact(warehouse, AIR)
    assert set(warehouse.read(AIR).inputFiles()) == new_files


def test_compacts_entire_unpartitioned_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for city_id in (1, 2, 3):
        warehouse.append(CITIES, make_df(spark, CITIES, [city(city_id)]))
    compact(warehouse, CITIES)
    assert (
        values(warehouse.read(CITIES), "city_id") == [1, 2, 3]
        and len(warehouse.read(CITIES).inputFiles()) == 1
    )


def test_late_failure_rolls_back_run_after_state_compaction(spark, tmp_path):
    warehouse = Warehouse.branch(
        spark, write_tables(tmp_path, cities=[city(1), city(2)])
    )
    responses = [
        response(run, run, "air_quality", 1, make_hourly_body([0], us_aqi=[10 * run]))
        for run in (1, 2)
    ]
    responses.append(response(3, 2, "weather", 2, None, status_code=503))
    for count, expected_aqi in enumerate([10, 20, 10], 1):
        load_new_runs(warehouse, make_df(spark, FEED_RESPONSES, responses[:count]))
        assert values(warehouse.read(AIR), "us_aqi") == [expected_aqi]
    assert (
        len(list(Path(warehouse.root).glob("stream_candidate_air*/week=*/*.parquet")))
        == 1
    )
    assert warehouse.read(API_REQUESTS).count() == 1 and set(
        values(warehouse.read(CYCLES), "cycle")
    ) == {1, 2, 3}
