"""Tests for mart calculations on worked examples, full builds and incremental refreshes."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, dayofmonth, expr

from hazeline.functions.times import at
from hazeline.ingest.updates import merge_deliveries
from hazeline.marts import alerts, risk, rolling
from hazeline.marts.build import build_marts, register_models
from hazeline.marts.live import LiveMarts
from hazeline.marts.refresh import Revision, refresh_marts
from hazeline.marts.tables import ANOMALIES, HOURLY_RISK, MARTS, QUALITY_SUMMARY
from hazeline.operators.series import Series
from hazeline.sources.feeds import AIR_QUALITY, WEATHER
from hazeline.sources.folders import scratch_space
from hazeline.sources.tables import CITIES, WEATHER_ALERTS
from hazeline.sources.warehouse import Warehouse
from tests.support import (
    air,
    assert_same_rows,
    city,
    make_df,
    hour,
    update,
    values,
    weather,
    write_tables,
)

WORKED_SERIES = {
    0: 10,
    1: 20,
    2: 30,
    3: None,
    4: 45,
    5: 45,
    6: 20,
    7: 50,
    100: 60,
    101: None,
}


def make_risk_mart(spark, *series: dict):
    """Build the hourly risk mart with one city per series, where each series maps hour offsets to AQI values."""
    air_rows = [
        air(city_id, offset, aqi)
        for city_id, aqi_by_hour in enumerate(series)
        for offset, aqi in aqi_by_hour.items()
    ]
    cities_df = make_df(spark, CITIES, map(city, range(len(series))))
    return risk.city_hourly_risk(
        make_df(spark, AIR_QUALITY.table, air_rows),
        make_df(spark, WEATHER.table, []),
        cities_df,
    )


def collect_in_time_order(df, column):
    return [value for _, value in values(df, "observation_time", column)]


def test_rolling_windows_count_readings_not_hours(spark):
    risk_df = make_risk_mart(spark, WORKED_SERIES)
    anomalies_df = rolling.aqi_anomalies(risk_df)
    forecast_df = rolling.aqi_forecast_baseline(risk_df)
    expected_z_scores = [
        None,
        None,
        2.121320,
        2.5,
        1.255828,
        -0.648886,
        1.507151,
        1.847028,
    ]
    assert collect_in_time_order(anomalies_df, "aqi_z_score") == pytest.approx(
        expected_z_scores, abs=1e-6
    )
    assert values(anomalies_df.filter("is_aqi_anomaly"), "observation_time") == [
        hour(4)
    ]
    assert collect_in_time_order(forecast_df, "forecast_aqi_baseline") == pytest.approx(
        [None, 10, 15, 20, 26.25, 30, 85 / 3, 35]
    )
    assert values(risk.latest_city_risk(risk_df), "observation_time", "rn") == [
        (hour(100), 1)
    ]


def test_anomaly_threshold_comparison_is_exact(spark):
    at_threshold = [
        ["0.1", "0.2", "0.3", "0.45"],
        ["9000000.1", "9000000.2", "9000000.3", "9000000.45"],
    ]
    below_threshold = [0, 20_000_000, 40_000_000, "69999999.9999"]
    zero_variance_history = ["40.1", "40.1", "40.1", 400]
    sharp_drop = [110, 120, 130, 0]
    series = [
        dict(enumerate(readings))
        for readings in (
            *at_threshold,
            below_threshold,
            zero_variance_history,
            sharp_drop,
        )
    ]
    latest_df = rolling.aqi_anomalies(make_risk_mart(spark, *series)).filter(
        "hour(observation_time) = 3"
    )
    assert values(latest_df.filter("is_aqi_anomaly"), "city_id") == [0, 1]
    assert values(
        latest_df.filter("aqi_z_score IS NULL"), "city_id", "rolling_std_aqi_24h"
    ) == [(3, 0.0)]


@pytest.mark.parametrize("mart", [rolling.aqi_anomalies, rolling.aqi_forecast_baseline])
def test_rolling_results_are_identical_regardless_of_later_readings_or_chunking(
    spark, short_pieces, mart
):
    rng = Random(5)
    risk_df = make_risk_mart(
        spark, {offset: rng.randint(0, 4_000_000) / 10_000 for offset in range(400)}
    )
    is_before_cutoff = col("observation_time") < at(hour(300))
    unchunked_series = Series(("city_id",), ("observation_time",))
    assert sorted(mart(risk_df).filter(is_before_cutoff).collect()) == sorted(
        mart(risk_df.filter(is_before_cutoff), unchunked_series).collect()
    )


def test_lookback_and_threshold_are_configurable(spark):
    anomalies_df = rolling.aqi_anomalies(
        make_risk_mart(spark, WORKED_SERIES), lookback=2, threshold=2.1
    )
    assert values(anomalies_df.filter("is_aqi_anomaly"), "observation_time") == [
        hour(2),
        hour(4),
    ]


def test_alert_summary(spark):
    rows = [
        {"city_id": 2, "expires_at": hour(12)},
        {"city_id": 2, "status": "Test"},
        {"city_id": 3, "event": "bare"},
        {
            "city_id": 4,
            "event": "older",
            "severity": "Extreme",
            "effective_at": hour(1),
        },
        {"city_id": 4, "event": "newer", "severity": "Minor", "effective_at": hour(2)},
        {"city_id": 5, "event": "undated", "severity": "Severe"},
        {
            "city_id": 5,
            "event": "future",
            "severity": "Moderate",
            "effective_at": hour(99),
        },
        {"city_id": 6, "event": "stamped", "ingested_at": hour(5)},
        {"city_id": 6, "event": "unstamped"},
        {"city_id": 6, "event": "unstamped, higher id"},
    ]
    alerts_df = make_df(
        spark,
        WEATHER_ALERTS,
        [{**row, "alert_id": str(index)} for index, row in enumerate(rows)],
    )
    summary_df = alerts.city_weather_alerts(
        make_df(spark, CITIES, map(city, range(1, 7))), alerts_df, hour(12)
    )
    assert values(
        summary_df,
        "city_id",
        "active_alert_count",
        "highest_alert_severity",
        "latest_alert_event",
    ) == [
        (1, 0, "None", None),
        (2, 0, "None", None),
        (3, 1, "None", "bare"),
        (4, 2, "Extreme", "newer"),
        (5, 2, "Severe", "future"),
        (6, 3, "None", "unstamped"),
    ]


def test_rebuild_removes_stale_rows_and_marts_are_queryable_by_name(spark, tmp_path):
    source_dir = write_tables(
        tmp_path, cities=[city(1)], air_quality_hourly=[air(1, -900, 10)]
    )
    warehouse = Warehouse.branch(spark, source_dir)
    with pytest.raises(FileNotFoundError, match="not built"):
        register_models(warehouse)
    build_marts(warehouse, hour(0))
    warehouse.replace(
        AIR_QUALITY.table, make_df(spark, AIR_QUALITY.table, [air(1, 0, 20)])
    )
    for name, mart_df in build_marts(warehouse, hour(0)).items():
        if "us_aqi" in mart_df.columns:
            assert values(spark.sql(f"SELECT us_aqi FROM {name}"), "us_aqi") == [20]


def test_incremental_refresh_matches_rebuild_and_recomputes_only_affected_rows(
    spark, tmp_path
):
    sparse_rows = [air(1, -100 * step, 10 + step * step % 17) for step in range(32)]
    other_city_rows = [air(2, 0, 10), air(2, 1, 30), air(3, 900, 55), air(4, 0, 100)]
    source_dir = write_tables(
        tmp_path,
        cities=map(city, range(1, 6)),
        air_quality_hourly=sparse_rows + other_city_rows,
    )
    updated_air_rows = [
        air(1, -200, 300),
        air(1, 0, None),
        air(3, 900, None),
        air(5, 0, 1),
    ]
    updates_by_feed = {
        AIR_QUALITY: make_df(
            spark,
            AIR_QUALITY.updates,
            [update(n, 9, row) for n, row in enumerate(updated_air_rows)],
        ),
        WEATHER: make_df(
            spark, WEATHER.updates, [update(1, 9, weather(4, 0, wind_speed_10m=1))]
        ),
    }
    refreshed = Warehouse.branch(spark, source_dir)
    rebuilt = Warehouse.branch(spark, source_dir)
    merge_deliveries(rebuilt, updates_by_feed)
    build_marts(rebuilt, hour(9))

    build_marts(refreshed, hour(0))
    historical_files = set(
        Path(refreshed.root).glob(f"{HOURLY_RISK.name}.parquet/week=2025-0*/*.parquet")
    )
    changes = merge_deliveries(refreshed, updates_by_feed)
    # If the unaffected city were recomputed, its rows would pick up this name.
    renamed_cities_df = rebuilt.read(CITIES).withColumn(
        "city_name", expr("if(city_id = 2, 'Renamed', city_name)")
    )
    refreshed.replace(CITIES, renamed_cities_df)
    for _ in range(2):
        refresh_marts(refreshed, changes, hour(9))

    assert historical_files and all(path.exists() for path in historical_files)
    for mart in MARTS:
        ignored_columns = ["city_name"] if "modeled_at" in mart.columns else []
        assert_same_rows(
            refreshed.read(mart).drop(*ignored_columns),
            rebuilt.read(mart).drop(*ignored_columns),
        )


def test_incremental_refresh_does_not_read_or_write_unaffected_partitions(
    spark, tmp_path
):
    offsets = range(-24 * 70, 10)
    air_rows = [air(1, n, 10) for n in offsets]
    weather_rows = [weather(1, n) for n in offsets]
    source_dir = write_tables(
        tmp_path,
        cities=[city(1)],
        air_quality_hourly=air_rows,
        weather_hourly=weather_rows,
    )
    warehouse = Warehouse.branch(spark, source_dir)
    for feed in (AIR_QUALITY, WEATHER):
        warehouse.create(feed.table)
    build_marts(warehouse, hour(0))

    def list_historical_files() -> set[Path]:
        files = Path(warehouse.root).glob("[amw]*.parquet/week=*/*.parquet")
        return {path for path in files if path.parent.name < "week=2025-10-27"}

    # Corrupt the ten earlier weekly partitions of every hourly table so that any attempt to read them fails.
    corrupted_files = list_historical_files()
    for path in corrupted_files:
        path.write_bytes(b"not Parquet")
    updates_by_feed = {
        AIR_QUALITY: make_df(spark, AIR_QUALITY.updates, [update(1, 9, air(1, 0, 34))])
    }
    refresh_marts(warehouse, merge_deliveries(warehouse, updates_by_feed), hour(9))

    assert (
        len({path.parent for path in corrupted_files}) == 6 * 10
        and list_historical_files() == corrupted_files
    )
    assert values(warehouse.read(QUALITY_SUMMARY), "row_count") == [len(offsets)] * 3
    assert (
        values(warehouse.read(ANOMALIES, ["2025-10-27"]), "rolling_avg_aqi_24h")[-10:]
        == [10] + [11] * 9
    )


def test_latest_risk_prefilters_weather_to_matching_hours_regardless_of_age(
    spark, tmp_path, request
):
    weather_rows = [
        weather(city_id, -n, rain=n) for city_id in (1, 2, 3) for n in range(1000)
    ]
    tables = {
        "air_quality_hourly": [air(1, -5, 10), air(1, 0, 10), air(2, -900, 20)],
        "weather_hourly": weather_rows,
    }
    marts = LiveMarts.of(
        spark, write_tables(tmp_path, cities=map(city, (1, 2, 3)), **tables)
    )
    _, filtered_weather_df = risk.prefilter_weather(
        risk.get_latest_readings(marts.air), marts.weather
    )
    assert (
        values(filtered_weather_df, "city_id", "rain")
        == values(marts.latest_risk(), "city_id", "rain")
        == [(1, 0), (2, 900)]
    )

    request.getfixturevalue("nothing_is_small")
    _, filtered_weather_df = risk.prefilter_weather(
        risk.get_latest_readings(marts.air), marts.weather
    )
    assert values(filtered_weather_df, "rain") == [0] * 3 + [900] * 3
    assert risk.prefilter_weather(marts.air.limit(0), marts.weather)[1].isEmpty()


def test_historical_update_affects_only_next_24_readings(spark, tmp_path):
    air_rows = [
        air(city_id, offset, 10)
        for city_id in (1, 2)
        for offset in [*range(0, 240), *range(480, 720, 2)]
    ]
    warehouse = Warehouse.branch(
        spark, write_tables(tmp_path, air_quality_hourly=air_rows)
    )
    with scratch_space(spark) as scratch:
        revision = Revision.of(
            warehouse, make_df(spark, AIR_QUALITY.table, [air(1, 230, 10)]), scratch
        )
        days_df = revision.days.withColumn("day", dayofmonth("day"))
        assert values(days_df.filter("is_stale"), "city_id", "day") == [
            (1, 10),
            (1, 21),
            (1, 22),
        ]
        assert values(days_df, "day") == [9, 10, 21, 22, 29, 30]
