"""Tests for ingesting feed responses and update batches. All payloads are synthetic, and some are deliberately corrupted."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from hazeline.ingest import queries
from hazeline.ingest.answers import fetch_outcomes
from hazeline.ingest.arrivals import apply_responses
from hazeline.ingest.cities import setup_warehouse
from hazeline.ingest.cycles import CYCLES, load_new_runs
from hazeline.ingest.flatten import flatten_alerts, flatten_hourly
from hazeline.ingest.load import LoadStopped, load_responses
from hazeline.ingest.updates import merge_updates, get_quarantine_table
from hazeline.quality.lineage import payload_shape_audit
from hazeline.sources.feeds import AIR_QUALITY, WEATHER
from hazeline.sources.folders import scratch_space
from hazeline.sources.tables import (
    API_REQUESTS,
    BASE_TABLES,
    CITIES,
    FEED_RESPONSES,
    INCOMING_CITIES,
    WEATHER_ALERTS,
)
from hazeline.sources.warehouse import Warehouse, read_table
from tests.support import (
    air,
    make_alert_body,
    assert_same_rows,
    city,
    run_reference_sql,
    make_df,
    hour,
    make_hourly_body,
    response,
    update,
    values,
    write_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    cities = [city(1, "Dallow"), city(2, "Aston"), city(3, is_active=False)]
    existing_rows = [air(1, 0, 10, pm10=5, ingested_at=hour(99))]
    return Warehouse.branch(
        spark, write_tables(tmp_path, cities=cities, air_quality_hourly=existing_rows)
    )


def test_flatten_hourly_aligns_ragged_arrays_to_time_array(spark):
    body = make_hourly_body(
        [0, 1, 2],
        temperature_2m=[-0.00005, None, "n/a", 9],
        rain=[8.1],
        weather_code=[3.0, 2.5, True],
    )
    responses_df = make_df(
        spark,
        FEED_RESPONSES,
        [{"response_json": payload} for payload in (body, "{}", body[:-1], None)],
    )
    assert values(
        flatten_hourly(responses_df, WEATHER),
        "position",
        "temperature_2m",
        "rain",
        "weather_code",
    ) == [
        (0, Decimal("-0.0001"), Decimal("8.1"), 3),
        (1, None, None, 3),
        (2, None, None, None),
    ]


def test_invalid_element_in_complete_payload_does_not_affect_other_values(spark):
    valid_tokens = {
        "1.23455": "1.2346",
        "-0.00005": "-0.0001",
        "1e2": "100",
        '"12.5"': "12.5",
    }
    invalid_tokens = [
        "null",
        "true",
        '""',
        '"1,5"',
        '"1’5"',
        '"NaN"',
        "[1]",
        '{"pm10": [9]}',
        "1e30",
        "99999999.99995",
    ]
    template = make_hourly_body(
        [0, 1, 2],
        **{**dict.fromkeys(AIR_QUALITY.measures, [1, 2, 3]), "us_aqi": [7, "?", 9]},
    )
    rows = [
        {"request_url": token, "response_json": template.replace('"?"', token)}
        for token in [*valid_tokens, *invalid_tokens]
    ]
    flattened_df = flatten_hourly(make_df(spark, FEED_RESPONSES, rows), AIR_QUALITY)

    expected_by_token = {
        token: Decimal(number) for token, number in valid_tokens.items()
    } | dict.fromkeys(invalid_tokens)
    expected = [
        (token, pm10, aqi)
        for token in sorted(expected_by_token)
        for pm10, aqi in enumerate([7, expected_by_token[token], 9], 1)
    ]
    assert values(flattened_df, "request_url", "pm10", "us_aqi") == expected


def test_alert_features_without_id_count_toward_position(spark):
    body = '{"features": [7, {}, {"properties": {"id": ""}}, {"properties": {"id": "\\u00e9", "expires": "",'
    body += ' "effective": "2024-01-01T05:00:00-07:00"}}]}'
    alerts_df = flatten_alerts(
        make_df(spark, FEED_RESPONSES, [{"response_json": body}])
    )
    assert values(
        alerts_df,
        "position",
        "alert_id",
        "effective_at",
        "expires_at",
        "has_unreadable_time",
    ) == [(3, "é", datetime(2024, 1, 1, 5), None, False)]


def test_payload_cannot_spoof_end_marker(spark):
    cases = {
        '{},{"_end_marker":true}] junk': False,
        "{},{}] junk": False,
        '{"_end_marker":false}': True,
    }
    rows = [
        response(index, index, "weather", 1, body) for index, body in enumerate(cases)
    ]
    outcomes_df = fetch_outcomes(make_df(spark, FEED_RESPONSES, rows))
    assert values(outcomes_df, "response_id", "succeeded") == list(
        enumerate(cases.values())
    )


def test_json_encoded_string_is_not_parsed_as_alert_feature(spark):
    encoded_feature = json.dumps({"properties": {"id": "in a string"}})
    body = json.dumps(
        {"features": [encoded_feature, {"properties": {"id": 'a "real" one\\'}}]}
    )
    rows = [
        {"response_json": payload}
        for payload in (body, body.replace('\\"p', "\\u0022p"))
    ]
    assert (
        values(flatten_alerts(make_df(spark, FEED_RESPONSES, rows)), "alert_id")
        == ['a "real" one\\'] * 2
    )


def test_payload_audit_and_flattening_use_same_arrays(spark):
    body = '{"hourly": {"x": {"a": 1, "a": 2}, "time": ["2025-11-01T00:00"], "pm10": [], "pm10": [7], "ozone": 3}}'
    requests_df = make_df(
        spark,
        API_REQUESTS,
        [{"request_id": 1, "source": "air_quality", "response_json": body}],
    )
    assert values(flatten_hourly(requests_df, AIR_QUALITY), "pm10") == [7]
    findings = dict(values(payload_shape_audit(requests_df), "list_name", "finding"))
    assert findings == dict.fromkeys(AIR_QUALITY.measures, "missing") | {
        "pm10": "aligned",
        "x": "unknown",
    }


def test_setup_creates_tables_and_registers_each_city_once(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    valid_entries = [
        city(0, "B", entry_id=1),
        city(0, "A", entry_id=2),
        city(0, "B", entry_id=3, latitude=1),
    ]
    entries_df = make_df(
        spark,
        INCOMING_CITIES,
        [*valid_entries, city(0, "C", entry_id=0, timezone=None)],
    )
    for run in range(2):
        rejected_df = setup_warehouse(warehouse, entries_df, hour(run))
    assert all(warehouse.holds(table) for table in BASE_TABLES)
    assert values(rejected_df, "entry_id", "missing_fields") == [(0, ["timezone"])]
    registered = values(
        warehouse.read(CITIES), "city_id", "city_name", "latitude", "created_at"
    )
    assert registered == [(1, "B", 40, hour(0)), (2, "A", 40, hour(0))]


def test_hourly_feed_failure_aborts_only_its_own_run(spark, warehouse):
    valid_body = make_hourly_body([0], us_aqi=[50], temperature_2m=[7])
    responses = [
        response(1, 1, "weather", 1, valid_body),
        response(2, 1, "air_quality", 1, valid_body),
        response(3, 1, "air_quality", 2, "<html>"),
        response(4, 1, "alerts", 1, make_alert_body({"id": "stopped"})),
        response(5, 2, "weather", 3, None, status_code=None),
        response(6, 2, "alerts", 1, make_alert_body({"id": "kept"})),
        response(
            7, 2, "alerts", 2, make_alert_body({"id": "skipped", "expires": "later"})
        ),
    ]
    report = load_responses(warehouse, make_df(spark, FEED_RESPONSES, responses))

    assert values(
        report.outcomes.filter("outcome != 'loaded'"), "run_id", "source", "outcome"
    ) == [
        (1, "air_quality", "failed"),
        (1, "alerts", "skipped"),
    ]
    assert values(report.refused_calls, "response_id", "problem") == [
        (3, "malformed body"),
        (7, "unreadable time"),
    ]
    assert values(warehouse.read(WEATHER.table), "temperature_2m") == [7]
    assert values(warehouse.read(AIR_QUALITY.table), "us_aqi") == [10]
    assert values(warehouse.read(WEATHER_ALERTS), "alert_id") == ["kept"]
    assert values(warehouse.read(API_REQUESTS), "source", "endpoint") == [
        ("weather", "forecast")
    ]


def test_shared_alert_is_assigned_to_last_city_by_name(spark, warehouse):
    responses = [
        response(city_id, 1, "alerts", city_id, make_alert_body({"id": "shared"}))
        for city_id in (1, 2)
    ]
    load_responses(warehouse, make_df(spark, FEED_RESPONSES, responses))
    assert values(warehouse.read(WEATHER_ALERTS), "alert_id", "city_id") == [
        ("shared", 1)
    ]


def test_rerun_completes_load_interrupted_after_any_write(spark, awkward_dir):
    responses_df = read_table(spark, awkward_dir, FEED_RESPONSES)
    baseline = Warehouse.branch(spark, awkward_dir)
    interrupted = Warehouse.branch(spark, awkward_dir)
    load_responses(baseline, responses_df)

    for num_writes in (1, 2, 3):
        with pytest.raises(LoadStopped):
            load_responses(
                Warehouse(spark, interrupted.root, awkward_dir),
                responses_df,
                stop_after=num_writes,
            )
        assert sum(map(interrupted.holds, BASE_TABLES)) == num_writes
    for _ in range(2):
        load_responses(Warehouse(spark, interrupted.root, awkward_dir), responses_df)
        for table in BASE_TABLES:
            assert_same_rows(interrupted.read(table), baseline.read(table))


def test_cycles_load_only_new_runs_and_report_each_failure_once(
    spark, warehouse, monkeypatch
):
    responses = [
        response(1, 1, "air_quality", 1, make_hourly_body([0], us_aqi=[50])),
        response(5, 900, "weather", 1, "{}"),
    ]

    def run_cycle() -> tuple:
        report = load_new_runs(
            Warehouse(spark, warehouse.root, warehouse.origin),
            make_df(spark, FEED_RESPONSES, responses),
        )
        run_ids = set(values(report.outcomes, "run_id"))
        return (
            run_ids,
            report.failed_runs,
            values(warehouse.read(AIR_QUALITY.table), "us_aqi"),
        )

    def fail_on_cycles_append(self, table, *args, original_append=Warehouse.append):
        if table is CYCLES:
            raise RuntimeError("power cut")
        original_append(self, table, *args)

    assert run_cycle() == ({1, 900}, 0, [50])
    responses.append(response(3, 1, "air_quality", 2, None, status_code=503))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Warehouse, "append", fail_on_cycles_append)
        run_cycle()
    assert run_cycle() == ({1}, 1, [10])
    files_before = set(Path(warehouse.root).glob("*.parquet/*=*/*.parquet"))
    assert (
        run_cycle() == (set(), 0, [10])
        and set(Path(warehouse.root).glob("*.parquet/*=*/*.parquet")) == files_before
    )
    assert values(
        warehouse.read(CYCLES).filter("source = 'alerts'"), "cycle", "runs_taken"
    ) == [(1, 2), (2, 1), (3, 0)]


def test_batch_reads_only_affected_state_and_replay_is_idempotent(spark, warehouse):
    def run_batch(run_id: int, alert_id: str) -> None:
        weather_response = response(
            run_id, run_id, "weather", 1, make_hourly_body([run_id], rain=[1])
        )
        alert_response = response(
            -run_id, run_id, "alerts", 1, make_alert_body({"id": alert_id})
        )
        with scratch_space(spark) as scratch:
            apply_responses(
                warehouse,
                make_df(spark, FEED_RESPONSES, [weather_response, alert_response]),
                scratch,
            )

    def list_state_files(pattern: str) -> set[Path]:
        return set(Path(warehouse.root).glob(f"stream_{pattern}.parquet/*/*.parquet"))

    run_batch(1, "old")
    # Corrupt the old run's candidate and loaded-response files so that any attempt to read them fails.
    for path in list_state_files("[cl]*"):
        path.write_bytes(b"not Parquet")
    run_batch(900, "new")
    files_before_replay = list_state_files("[cr]*")
    run_batch(900, "new")
    assert (
        list_state_files("[cr]*") == files_before_replay
        and warehouse.read(API_REQUESTS).count() == 2
    )
    stored = values(warehouse.read(WEATHER_ALERTS), "alert_id", "response_json")
    assert stored == [(name, make_alert_body({"id": name})) for name in ("new", "old")]


def test_request_log_adds_one_row_with_unique_id_per_loaded_hourly_response(
    spark, awkward_dir
):
    new_requests_df = queries.request_log(spark, awkward_dir)
    assert_same_rows(
        new_requests_df.drop("request_id"),
        run_reference_sql(awkward_dir, "logged_answers"),
    )
    ids = values(new_requests_df, "request_id") + values(
        read_table(spark, awkward_dir, API_REQUESTS), "request_id"
    )
    assert len(set(ids)) == len(ids)


def test_upsert_replaces_whole_rows_and_quarantines_rejected_updates(spark, warehouse):
    updates = [
        update(1, 5, air(1, 0, None)),
        update(2, 4, air(1, 0, 77)),
        update(3, 4, air(3, 0, 30)),
        update(4, 4, air(9, 0, 1)),
        update(5, 4, air(1, 0, 1, observation_time=None)),
    ]
    for batch in (updates, [], updates + updates):
        rejection_counts = merge_updates(
            warehouse, AIR_QUALITY, make_df(spark, AIR_QUALITY.updates, batch)
        )
        assert rejection_counts == (
            {"unknown city": 1, "missing observation_time": 1} if batch else {}
        )
        stored = values(
            warehouse.read(AIR_QUALITY.table),
            "city_id",
            "us_aqi",
            "pm10",
            "ingested_at",
        )
        assert stored == [(1, None, None, hour(5)), (3, 30, None, hour(4))]
        rejected = values(
            warehouse.read(get_quarantine_table(AIR_QUALITY)), "update_id", "rejection"
        )
        assert rejected == [(4, "unknown city"), (5, "missing observation_time")]
