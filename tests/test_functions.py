"""Tests for column expressions against hand-computed expected values."""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import product

from pyspark.sql.functions import col

from hazeline.functions import bands, bodies, times
from hazeline.functions.scoring import fahrenheit, risk_score


def evaluate(spark, expression, inputs, sql_type="string"):
    """Apply an expression to each input and return the results as strings."""
    df = spark.createDataFrame([(value,) for value in inputs], "value string")
    return [
        result
        for (result,) in df.select(
            expression(col("value").cast(sql_type)).cast("string")
        ).collect()
    ]


def assert_maps(spark, expression, cases, sql_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, sql_type))) == cases


def test_risk_score_and_label(spark):
    # Inputs are AQI, PM2.5, apparent temperature, wind speed and UV index.
    cases = {
        (None, None, None, None, None): ("0", "Low"),
        ("-10", "0", "0", "10", "0"): ("0", "Low"),
        ("30", "20", "20", "10", "0"): ("25", "Low"),
        ("30", "20.0001", "20", "10", "0"): ("25.00002", "Moderate"),
        ("50", "75", "-20", "10", "7.95"): ("50", "Moderate"),
        (None, "150", "20", "1", "9"): ("35", "Moderate"),
        ("99", "0", "40", "3", "0"): ("69.3", "High"),
        ("100", "0", "20", "3", "0"): ("75", "High"),
        ("100", "0", None, None, "8"): ("75", "High"),
        ("101", "0", "95", "3.1", "0"): ("80.7", "Severe"),
        ("99999999", "99999999", "95", "0", "8"): ("100", "Severe"),
    }
    columns = ["us_aqi", "pm2_5", "apparent_temperature", "wind_speed_10m", "uv_index"]
    raw_df = spark.createDataFrame(
        list(cases), ", ".join(f"{name} string" for name in columns)
    )
    readings_df = raw_df.select([col(name).cast("decimal(12,4)") for name in columns])
    scored = readings_df.select(risk_score(), bands.risk_label(risk_score())).collect()
    assert [tuple(row) for row in scored] == [
        (Decimal(score), label) for score, label in cases.values()
    ]


def test_aqi_category_upper_bounds_are_inclusive(spark):
    cases = {
        None: None,
        "-1": "Good",
        "50": "Good",
        "50.0001": "Moderate",
        "100": "Moderate",
        "150": "Unhealthy for Sensitive Groups",
        "200": "Unhealthy",
        "300": "Very Unhealthy",
        "301": "Hazardous",
    }
    assert_maps(spark, bands.aqi_category, cases, "decimal(12,4)")


def test_fahrenheit_rounds_half_away_from_zero(spark):
    assert_maps(
        spark,
        fahrenheit,
        {"0.25": "32.5", "-20.25": "-4.5", "95": "203.0", None: None},
        "decimal(12,4)",
    )


def test_severity_requires_exact_match(spark):
    cases = {
        "Extreme": "Extreme",
        "Unknown": "Unknown",
        "severe": "None",
        " Minor": "None",
        None: "None",
    }
    assert_maps(
        spark,
        lambda severity: bands.severity_label(bands.severity_rank(severity)),
        cases,
    )


def test_wall_clock_drops_utc_offset_and_rejects_unsupported_formats(spark):
    valid_cases = {
        "2024-01-01T05:00": "2024-01-01 05:00:00",
        "2024-01-01T05:00Z": "2024-01-01 05:00:00",
        "2024-01-01T05:00:09-07:00": "2024-01-01 05:00:09",
        "2025-03-09T02:30+05:30": "2025-03-09 02:30:00",
    }
    malformed = [
        None,
        "",
        "later",
        "2024-01-01",
        "2024-01-01 05:00",
        "2024-01-01T05:00\n",
        "2024-01-01T05:00:00.5",
    ]
    out_of_range = [
        "2023-02-29T05:00",
        "2024-01-01T24:00",
        "2024-01-01T23:59:60",
        "0000-01-01T00:00",
    ]
    assert_maps(
        spark, times.wall_clock, valid_cases | dict.fromkeys(malformed + out_of_range)
    )


def test_display_time_handles_daylight_saving_time(spark):
    cases = {
        "2024-07-01 12:00:59": "2024-07-01 06:00 MT",
        "2025-11-02 07:00:00": "2025-11-02 01:00 MT",
        "2025-11-02 08:00:00": "2025-11-02 01:00 MT",
        "2025-03-09 02:30:00": "2025-03-08 19:30 MT",
        None: None,
    }
    assert_maps(spark, times.display_time, cases, "timestamp_ntz")


def test_local_time_accepts_only_iana_time_zones(spark):
    noon_utc = datetime(2025, 11, 1, 14, tzinfo=timezone(timedelta(hours=2)))
    valid_cases = {
        "Asia/Colombo": "2025-11-01 17:30:00",
        "America/Denver": "2025-11-01 06:00:00",
    }
    invalid_cases = dict.fromkeys(["not set", "", "+05:00", "america/denver", None])
    assert_maps(
        spark,
        lambda zone: times.local_time(noon_utc, zone),
        valid_cases | invalid_cases,
    )


def test_is_json_object_requires_single_well_formed_object(spark):
    # All inputs are synthetic, and most are intentionally malformed.
    valid = [
        "{}",
        ' {"hourly": 5}\n',
        '{"a": 1, "a": 2}',
        '{"hourly": {"time": {"x": [1]}}}',
    ]
    invalid = [
        None,
        "",
        "<html>",
        "null",
        "5",
        "[{}]",
        '{"a": 1',
        "{} x",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": "\n"}',
    ]
    cases = dict.fromkeys(valid, "true") | dict.fromkeys(invalid, "false")
    assert_maps(spark, bodies.is_json_object, cases)


def test_json_validation_matches_strict_parser_on_corrupted_bodies(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    # Truncate or corrupt a synthetic response body at every position.
    body = '{"hourly":{"time":["2025-01-01T00:00","x"],"pm10":[1.5,null,3]},"features":[{"id":"a"}]}'
    insertions = ["", "NaN", ",", "]", "}", "[", '"', "'", ":", "\n", "\\"]
    edits = product(range(len(body)), insertions, (0, 1, len(body)))
    mutated_bodies = {
        body[:pos] + insertion + body[pos + delete_count :]
        for pos, insertion, delete_count in edits
    }
    cases = {text: str(is_json_object(text)).lower() for text in mutated_bodies}
    assert_maps(spark, lambda text: bodies.valid_json_or_null(text).isNotNull(), cases)
