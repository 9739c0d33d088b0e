"""Tests for planning and sending HTTP requests. All responses are stubbed; no test opens a connection."""

import io
from urllib.error import HTTPError

import pytest

from hazeline.ingest.answers import fetch_outcomes
from hazeline.sources import fetch
from hazeline.sources.feeds import plan_requests
from hazeline.sources.tables import CITIES, FEED_RESPONSES
from hazeline.sources.warehouse import Warehouse
from tests.support import city, make_df, hour, values

REQUEST = {
    "request_url": "https://feed.example/",
    "accept_header": None,
    "max_attempts": 3,
    "timeout_seconds": 60,
}


@pytest.mark.parametrize(
    ("answers", "made", "pauses"),
    [
        ([(200, "{}")], 1, []),
        ([(None, None), (200, "{}")], 2, [10]),
        ([(404, "{}"), (200, "<html>"), (200, "{}")], 3, [10, 20]),
        ([(200, "[]"), (200, '{"a": NaN}'), (500, ""), (200, "{}")], 3, [10, 20]),
    ],
)
def test_retries_request_with_backoff(answers, made, pauses):
    responses, delays = iter(answers), []
    attempts = fetch.Fetcher(
        transport=lambda *_: next(responses), pause=delays.append
    ).attempts(REQUEST)
    assert [
        (attempt["status_code"], attempt["response_json"]) for attempt in attempts
    ] == answers[:made]
    assert delays == pauses


def test_http_get_returns_response_on_http_error_and_none_on_timeout(monkeypatch):
    calls = []

    def fake_urlopen(request, timeout):
        calls.append((request.get_header("Accept"), timeout))
        if len(calls) == 1:
            raise HTTPError(request.full_url, 429, "", {}, io.BytesIO(b"slow down"))
        raise TimeoutError

    monkeypatch.setattr(fetch, "urlopen", fake_urlopen)
    results = [
        fetch.http_get("https://feed.example/", {"Accept": "application/geo+json"}, 60)
        for _ in range(2)
    ]
    assert results == [(429, "slow down"), (None, None)]
    assert calls[0] == ("application/geo+json", 60)


def test_base_urls_can_be_overridden(spark):
    cities_df = make_df(spark, CITIES, [city(1, latitude=40, longitude="-0.1275")])
    requests_df = plan_requests(
        cities_df, {"alerts": "https://mirror.example/a?key=1"}
    ).filter("source = 'alerts'")
    assert values(requests_df, "request_url") == [
        "https://mirror.example/a?key=1&point=40.0%2C-0.1275"
    ]


def test_land_run_writes_each_attempt_exactly_once(spark, tmp_path):
    def transport(url, headers, timeout):
        return (
            (503, None)
            if "air.example" in url or "geo+json" in headers["Accept"]
            else (200, "{}")
        )

    cities_df = make_df(
        spark, CITIES, [city(1), city(2, country="Orvessia"), city(3, is_active=False)]
    )
    landing = Warehouse(spark, str(tmp_path))
    fetcher = fetch.Fetcher(2, transport=transport, pause=lambda _: None)
    for run_id in (1, 1, 2):
        responses_df = fetch.land_run(
            landing, plan_requests(cities_df), run_id, hour(run_id), fetcher
        )

    assert values(
        fetch_outcomes(responses_df),
        "source",
        "city_id",
        "succeeded",
        "attempt",
        "waited_seconds",
    ) == [
        ("air_quality", 1, False, 3, 30),
        ("air_quality", 2, False, 3, 30),
        ("alerts", 1, False, 1, 0),
        ("weather", 1, True, 1, 0),
        ("weather", 2, True, 1, 0),
    ]
    response_ids = values(landing.read(FEED_RESPONSES), "response_id")
    assert len(response_ids) == len(set(response_ids)) == 18
