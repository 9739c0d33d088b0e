"""Test analytics and monitoring queries on a small synthetic dataset against hand-calculated results.

City 1 (Denver time) has AQI readings of 40, 110 and 120 at hours -1, 0 and 1, null at hour 2, and 130 at hour 7.
The risk scores are 28, 79 (PM2.5 of 10), 90 (PM2.5 of 30), 0 and 91. City 2 has one reading of 10, which scores 7.
"""

from datetime import date
from math import sqrt

import pytest

from hazeline.catalog import discover_queries
from tests.support import (
    air,
    city,
    hour,
    make_hourly_body,
    update,
    values,
    weather,
    write_tables,
)

QUERIES = discover_queries()


def logged(
    request_id: int, source: str, request_hour: float, response_json: str
) -> dict:
    request = {"request_id": request_id, "source": source, "city_id": 1}
    return {
        **request,
        "requested_at": hour(request_hour),
        "response_json": response_json,
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    revisions = [(1, 3, 45), (2, 2, 160), (3, 3, 50), (3, 3, 50)]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        cities=[city(1, state_region="West"), city(2, timezone="Nowhere")],
        air_quality_hourly=[
            *(
                air(1, -1, 40),
                air(1, 0, 110, pm2_5=10),
                air(1, 1, 120, pm2_5=30),
                air(1, 2, None),
            ),
            *(
                air(1, 7, 130, ingested_at=hour(9)),
                air(2, 0, 10, ingested_at=hour(8.5)),
            ),
        ],
        weather_hourly=[
            weather(1, 0, wind_speed_10m=20, precipitation=1),
            weather(1, 1, wind_speed_10m=5),
        ],
        weather_alerts=[{"alert_id": "A", "city_id": 2, "severity": "Minor"}],
        air_quality_updates=[
            *(
                update(update_id, poll_hour, air(1, 0, aqi))
                for update_id, poll_hour, aqi in revisions
            ),
            *(update(4, 3, air(2, 1, 100)), update(5, 3, air(1, 7, 131))),
        ],
        api_requests=[
            logged(
                1,
                "air_quality",
                5,
                make_hourly_body([-1, 3], us_aqi=[40, 70], pm10=[None]),
            ),
            logged(
                2,
                "air_quality",
                4,
                make_hourly_body([-1, 0], us_aqi=[99, 110, 1], pollen=[]),
            ),
            logged(3, "weather", 4, make_hourly_body([0], rain=[2])),
            logged(4, "weather", 4, "{}"),
        ],
    )


# Query name -> (filter condition, columns to compare, expected rows).
EXAMPLES = {
    "current_city_conditions": (
        "true",
        "city_id local_time observation_time age_minutes environmental_risk_score active_alert_count",
        [(1, hour(6), hour(1), 300, 90, 0), (2, None, None, None, None, 1)],
    ),
    "daily_city_trends": (
        "city_id = 1",
        "observation_date hour_count aqi_hours avg_aqi peak_time avg_pm2_5 total_precipitation max_aqi_change",
        [
            (date(2025, 10, 31), 1, 1, 40, hour(-1), None, None, None),
            (date(2025, 11, 1), 4, 3, 120, hour(7), 20, 1, 90),
        ],
    ),
    "regional_risk_segments": (
        "level != 'country'",
        "level state_region city_count low_hours moderate_hours high_hours severe_hours avg_risk_score",
        [
            ("all", None, 2, 2, 1, 0, 3, 295 / 6),
            ("region", None, 1, 1, 0, 0, 0, 7),
            ("region", "West", 1, 1, 1, 0, 3, 57.6),
        ],
    ),
    "unhealthy_air_episodes": (
        "true",
        "started_at ended_at hour_count peak_aqi peak_time avg_aqi",
        [
            (hour(0), hour(1), 2, 120, hour(1), 115),
            (hour(7), hour(7), 1, 130, hour(7), 130),
        ],
    ),
    "weather_pollutant_correlation": (
        "pair_count > 0",
        "pollutant weather_measure pair_count correlation",
        [("pm2_5", "precipitation", 1, None), ("pm2_5", "wind_speed_10m", 2, -1.0)],
    ),
    # The moving average predicts 40, 75 and 90 (errors 70, 45, 40). The previous-value forecast has errors 70, 10, 10.
    "forecast_backtest": (
        "method != 'avg_12'",
        "method forecast_count mae rmse category_hits",
        [
            ("avg_6", 3, 155 / 3, sqrt(8525 / 3), 0),
            ("previous", 3, 30.0, sqrt(1700), 2),
        ],
    ),
    # The moving average stays at 100 until the reading of 40 leaves the six-value window.
    "aqi_forecast_next_day": (
        "city_id = 1 AND hours_ahead IN (1, 3, 4)",
        "hours_ahead forecast_time forecast_aqi",
        [(1, hour(8), 100.0), (3, hour(10), 100.0), (4, hour(11), 110.0)],
    ),
    # The smoothed levels are 40, 75, 97.5 and 113.75, with forecast errors of 70, 45 and 32.5.
    "aqi_smoothed_forecast": (
        "weight_percent = 50",
        "city_id forecast_count mae next_forecast",
        [(1, 3, 147.5 / 3, 113.75), (2, 0, None, 10.0)],
    ),
    "risk_label_changes": (
        "true",
        "city_id observation_time change old_score old_label new_score new_label",
        [
            (1, hour(0), "lowered", 79, "Severe", 35, "Moderate"),
            (2, hour(1), "added", None, None, 70, "High"),
        ],
    ),
    "city_freshness": (
        "city_id = 2 OR source = 'air_quality'",
        "city_id source row_count age_minutes is_stale",
        [
            (1, "air_quality", 5, 180, False),
            (2, "air_quality", 1, 210, True),
            (2, "weather", 0, None, True),
        ],
    ),
    "series_gaps": (
        "true",
        "source gap_after gap_before missing_hours",
        [("air_quality", hour(2), hour(7), 4)],
    ),
    # In polling order, the AQI versions are 160, 45 and 50.
    "aqi_revision_drift": (
        "true",
        "version_count first_aqi last_aqi largest_step category_changes",
        [(3, 160, 50, 115, 1)],
    ),
    "payload_shape_audit": (
        "list_name IN ('time', 'us_aqi', 'pm10', 'pollen')",
        "list_name finding first_request_id",
        [
            *[("pm10", "missing", 2), ("pm10", "short", 1), ("pollen", "unknown", 2)],
            *[("time", "missing", 4), ("us_aqi", "aligned", 1), ("us_aqi", "long", 2)],
        ],
    ),
    # Hour -1 matches the later request, and hour 0 has a PM2.5 mismatch.
    "log_reconciliation": (
        "true",
        "city_id equal_hours differing_hours stored_only_hours logged_only_hours",
        [(1, 1, 1, 3, 1), (2, 0, 0, 1, 0)],
    ),
    "replay_request_log": (
        "true",
        "observation_time us_aqi rain weather_request_id air_quality_request_id",
        [
            (hour(-1), 40, None, None, 1),
            (hour(0), 110, 2, 3, 2),
            (hour(3), 70, None, None, 1),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_calculated_result(spark, folder, name):
    condition, columns, rows = EXAMPLES[name]
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]
    assert (
        values(QUERIES[name](spark, folder).filter(condition), *columns.split())
        == expected
    )
