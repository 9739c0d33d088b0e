"""Small synthetic test tables that cover edge cases.

The data is skewed toward one city, timestamps fall off the hour and around a DST transition, values sit on band
boundaries or at the limits of their type, and response bodies are deliberately malformed.
"""

import json
from datetime import datetime
from itertools import count
from random import Random

from hazeline.sources.tables import AIR_MEASURES, WEATHER_MEASURES
from tests.support import (
    START,
    air,
    make_alert_body,
    city,
    hour,
    make_hourly_body,
    response,
    update,
    weather,
)

CITIES = [
    city(1, "Port Velmora", state_region="East"),
    city(2, "Port Velmora", state_region="West", timezone="Asia/Colombo"),
    city(3, "port velmora ", country="united states", timezone="not set"),
    city(4, "Ångström", country="Orvessia", is_active=False, longitude="-0.127500"),
    city(5, "\U0001d400 Town", is_active=None, latitude=0),
    city(6, "Ａ Town", state_region="East", latitude="0.000001", timezone="+05:00"),
    city(-7, "", timezone="Pacific/Honolulu"),
    city(2**40, "No Readings"),
]
_CITY_IDS = [1] * 6 + [2, 3, 4, 5, 6, -7, 99]
_VALUES = [
    None,
    0,
    -9,
    3,
    8,
    35,
    50,
    "50.0001",
    95,
    100,
    101,
    120,
    150,
    200,
    300,
    301,
    "0.25",
    "-20.25",
    "33.3333",
]
_SEVERITIES = [
    "Extreme",
    "Severe",
    "Moderate",
    "Minor",
    "Unknown",
    "severe",
    " Minor",
    "",
    None,
]
_BROKEN_BODIES = [
    None,
    "",
    "<html>Busy</html>",
    '{"hourly": {"time": ["2025-11-01T00:00"]}',
    "[]",
    "{} {}",
    "null",
]

# Hours from START to a local time that falls in the North American DST gap.
_DST_GAP_OFFSET = (datetime(2025, 3, 9, 2, 30) - START).total_seconds() / 3600


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    random = Random(seed)
    make_air, make_weather, make_alert = (
        lambda factory=factory: factory(random)
        for factory in (_random_air_row, _random_weather_row, _random_alert)
    )
    extremes = [
        air(2, 300 + offset, value)
        for offset, value in enumerate(["99999999.9999", "-99999999.9999"] * 2)
    ]
    flat_then_spike = [
        air(6, 400 + offset, value)
        for offset, value in enumerate(["40.1"] * 30 + [400])
    ]
    return {
        "cities": CITIES,
        "incoming_cities": _random_city_list(random),
        "air_quality_hourly": _deduplicate_by_city_hour(
            [make_air() for _ in range(900)]
        )
        + extremes
        + flat_then_spike,
        "weather_hourly": _deduplicate_by_city_hour(
            [make_weather() for _ in range(900)]
        ),
        "weather_alerts": [{**make_alert(), "alert_id": f"A-{i}"} for i in range(160)],
        "api_requests": _random_request_log(random),
        "feed_responses": _random_responses(random),
        "air_quality_updates": _random_updates(
            random, make_air, 500, "city_id", "observation_time"
        ),
        "weather_updates": _random_updates(
            random, make_weather, 300, "city_id", "observation_time"
        ),
        "alert_updates": _random_updates(
            random, make_alert, 120, "city_id", "alert_id"
        ),
    }


def _random_offset(random: Random) -> float:
    base = random.randint(-60, 70)
    return random.choices(
        [base, base + 0.5, 5, -24 * base, _DST_GAP_OFFSET + base % 9], [30, 2, 8, 1, 1]
    )[0]


def _random_nullable_time(random: Random) -> datetime | None:
    return random.choice(
        [None, hour(9), hour(8.99999), hour(12.01), hour(random.uniform(-200, 9))]
    )


def _random_air_row(random: Random) -> dict:
    measures = {name: random.choice(_VALUES) for name in AIR_MEASURES}
    return air(
        random.choice(_CITY_IDS),
        _random_offset(random),
        **measures,
        ingested_at=_random_nullable_time(random),
    )


def _random_weather_row(random: Random) -> dict:
    measures = {name: random.choice(_VALUES) for name in WEATHER_MEASURES}
    measures |= {
        "weather_code": random.choice([None, 3]),
        "precipitation": random.choice([None, "0.1"]),
    }
    return weather(
        random.choice(_CITY_IDS),
        _random_offset(random),
        **measures,
        ingested_at=_random_nullable_time(random),
    )


def _deduplicate_by_city_hour(rows: list[dict]) -> list[dict]:
    return list(
        {(row["city_id"], row["observation_time"]): row for row in rows}.values()
    )


def _random_alert(random: Random) -> dict:
    start = random.choice([_random_offset(random), random.randint(-400, 70)])
    end = random.choices(
        [start + random.choice([-1, 0, 0.5, 1, 2, 7]), start + 150, 12, 60],
        [20, 1, 1, 1],
    )[0]
    return {
        "alert_id": random.choice(
            ["", " A-1", "a-1", *(f"A-{i}" for i in range(140, 200))]
        ),
        "city_id": random.choice([*_CITY_IDS, None]),
        "event": random.choice([None, "Wind", "100% Fog"]),
        "headline": random.choice([None, "", "Two\nlines"]),
        "severity": random.choice(_SEVERITIES),
        "status": random.choice(["Actual"] * 5 + [None, "Test", "actual"]),
        "effective_at": random.choice([hour(start)] * 9 + [None]),
        "expires_at": random.choice([hour(end)] * 6 + [None]),
        "ingested_at": _random_nullable_time(random),
    }


def _random_updates(
    random: Random, make_row, num_rows: int, *key_columns: str
) -> list[dict]:
    rows = [
        update(3 * i - 70, random.choice([-300, 12, 15, 17.5, 60]), make_row())
        for i in range(num_rows)
    ]
    for row in random.sample(rows, 10):
        row[random.choice(key_columns)] = None
    return rows + random.choices(rows, k=20) + [rows[0]] * 60


def _random_city_list(random: Random) -> list[dict]:
    candidates = [
        *CITIES,
        city(0, "New"),
        city(0, "new"),
        city(0, "New", state_region=""),
    ]
    entries = [random.choice(candidates) for _ in range(40)]
    overrides = [{}] * 8 + [{"timezone": None}, {"city_name": None}]
    return [
        {**row, **random.choice(overrides), "entry_id": 50 - i, "latitude": i}
        for i, row in enumerate(entries)
    ]


def _random_response_body(random: Random, source: str) -> str | None:
    if random.random() < 0.08:
        return random.choice(_BROKEN_BODIES)
    if random.random() < 0.08:
        return random.choice(
            [
                "{}",
                '{"hourly": {}, "features": null}',
                '{"hourly": {"time": 5}, "features": {}}',
            ]
        )
    if source == "alerts":
        times = ["2025-11-01T05:00:00-07:00", "2025-11-04T05:00Z"] * 8 + [
            "",
            None,
            "later",
        ]
        alert_ids = ["", None, "A-1", "A-2", "B-é", "B-2"]
        features = [
            {
                "id": random.choice(alert_ids),
                "severity": random.choice(_SEVERITIES),
                "expires": random.choice(times),
            }
            for _ in range(random.randint(0, 4))
        ]
        return make_alert_body(*features)
    names = [
        *(WEATHER_MEASURES if source == "weather" else AIR_MEASURES),
        "pollen",
        "US_AQI",
    ]
    values = [None, 3.0, 2.5, -0.00005, 1.23455, 120, 1e2, 1e30, True, "n/a"]
    measures = {
        name: random.choices(values, k=random.choice([4, 4, 2, 6]))
        for name in random.sample(names, 7)
    }
    body = json.loads(
        make_hourly_body([_random_offset(random) for _ in range(4)], **measures)
    )
    body["hourly"][random.choice(names)] = random.choice([None, 7, {"values": [1]}])
    body["hourly"]["time"][0] += random.choice(["", "Z", ":30+05:30"])
    if random.random() < 0.05:
        body["hourly"]["time"][1] = random.choice(
            [None, "", "2025-02-30T00:00", "2025-11-01 00:00", 17]
        )
    return json.dumps(body, indent=random.choice([None, 1]))


def _random_request_log(random: Random) -> list[dict]:
    return [
        {
            "request_id": 2 * i,
            "source": source,
            "endpoint": "any",
            "city_id": random.choice([*_CITY_IDS, None]),
            "response_json": _random_response_body(random, source),
            "requested_at": _random_nullable_time(random),
        }
        for i, source in enumerate(
            random.choices(["weather", "air_quality", "pollen"], [5, 5, 1], k=90)
        )
    ]


def _random_responses(random: Random) -> list[dict]:
    ids = count(1)
    rows = [
        response(next(ids), 50, "pollen", 1, "{}"),
        response(next(ids), 51, "weather", 1, "{}", attempt=4),
    ]
    for run_id in range(1, 25):
        run_at = hour(random.choice([12, 15, 15, 60]))
        for city_id in {1, *random.sample(_CITY_IDS, 3)}:
            for source in ("weather", "air_quality", "alerts"):
                for attempt in random.choice([[1], [1], [1, 1], [2, 1], [1, 2, 3, 4]]):
                    status = random.choice([200] * 20 + [304, 429, None])
                    fields = {
                        "run_at": run_at,
                        "attempt": attempt,
                        "status_code": status,
                    }
                    rows.append(
                        response(
                            next(ids),
                            run_id,
                            source,
                            city_id,
                            _random_response_body(random, source),
                            **fields,
                        )
                    )
    return rows + random.choices(rows, k=15)
