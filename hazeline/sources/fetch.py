"""Calling the feeds from the executors and landing every attempt as a row of ``feed_responses``."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hazeline.functions.times import at
from hazeline.operators.ranking import get_max_id, with_surrogate_ids
from hazeline.sources.feeds import FEEDS, BACKOFF_STEP_SECONDS
from hazeline.sources.tables import FEED_RESPONSES
from hazeline.sources.warehouse import Warehouse

#: Takes a URL, headers and a timeout; returns the status and body, both ``None`` if there is no response.
Transport = Callable[[str, Mapping[str, str], int], tuple[int | None, str | None]]

# Maximum number of calls whose response bodies a task buffers at a time.
_MAX_BUFFERED_CALLS = 512
_ATTEMPT_SCHEMA = pa.schema(
    [
        ("attempt", pa.int32()),
        ("status_code", pa.int32()),
        ("response_json", pa.string()),
    ]
)


def http_get(
    url: str, headers: Mapping[str, str], timeout: int
) -> tuple[int | None, str | None]:
    """Return a GET's status and body, even for HTTP errors, or ``(None, None)`` on a timeout or connection error."""
    try:
        try:
            response = urlopen(Request(url, headers=dict(headers)), timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class Fetcher:
    """Distributed HTTP client. Concurrency is capped at ``tasks * calls_per_task`` to respect rate limits."""

    tasks: int = 8
    calls_per_task: int = 8
    user_agent: str = "hazeline"
    transport: Transport = http_get
    pause: Callable[[float], None] = time.sleep

    def attempts(self, request: Mapping) -> list[dict]:
        """Retry a request with linear backoff until it succeeds with a JSON object or runs out of attempts."""
        headers = {
            "User-Agent": self.user_agent,
            "Accept": request["accept_header"] or "*/*",
        }
        records = []
        for attempt in range(1, request["max_attempts"] + 1):
            if records:
                self.pause(BACKOFF_STEP_SECONDS * len(records))
            status, body = self.transport(
                request["request_url"], headers, request["timeout_seconds"]
            )
            records.append(
                {"attempt": attempt, "status_code": status, "response_json": body}
            )
            if status is not None and status < 400 and _is_json_object(body):
                break
        return records

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Return one row per attempt. Every evaluation calls the feeds again, so write the result only once."""
        attempt_fields = "attempt int, status_code int, response_json string"
        return requests_df.repartition(self.tasks, "request_url").mapInArrow(
            self._fetch_batches, f"{requests_df.schema.toDDL()}, {attempt_fields}"
        )

    def _fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(self.calls_per_task) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _MAX_BUFFERED_CALLS):
                    chunk = batch.slice(start, _MAX_BUFFERED_CALLS)
                    results = list(pool.map(self.attempts, chunk.to_pylist()))
                    requests = chunk.take(
                        [
                            index
                            for index, records in enumerate(results)
                            for _ in records
                        ]
                    )
                    responses = pa.RecordBatch.from_pylist(
                        [record for records in results for record in records],
                        _ATTEMPT_SCHEMA,
                    )
                    yield pa.record_batch(
                        requests.columns + responses.columns,
                        requests.column_names + responses.column_names,
                    )


def land_run(
    landing: Warehouse,
    requests_df: DataFrame,
    run_id: int,
    run_at: datetime,
    fetcher: Fetcher = Fetcher(),
) -> DataFrame:
    """Send a run's requests, append every attempt to the landing table and return the run's rows.

    A retried task resends its requests, but only one task attempt is committed, and a rerun skips
    requests that have already landed. Each response is therefore written exactly once.
    """
    landed_df = landing.read(FEED_RESPONSES)
    request_key = ["source", "city_id"]
    pending_df = requests_df.join(
        landed_df.filter(col("run_id") == run_id), request_key, "left_anti"
    )
    attempts_df = fetcher.fetch(
        with_surrogate_ids(pending_df, request_key, "call_number", after=-1)
    )
    ids_per_call = max(feed.max_attempts for feed in FEEDS)
    response_id = (
        col("call_number") * ids_per_call
        + col("attempt")
        + get_max_id(landed_df, "response_id")
    )
    metadata_columns = {
        "response_id": response_id,
        "run_id": lit(run_id),
        "run_at": at(run_at),
    }
    landing.append(FEED_RESPONSES, attempts_df.withColumns(metadata_columns))
    return landing.read(FEED_RESPONSES).filter(col("run_id") == run_id)


def _is_json_object(body: str | None) -> bool:
    """Check for a JSON object. ``parse_constant=int`` rejects ``NaN`` and ``Infinity``, which are not valid JSON."""
    try:
        return isinstance(json.loads(body or "", parse_constant=int), dict)
    except ValueError:
        return False
