"""Helpers for building small test tables and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import series
from hazeline.sources import tables
from hazeline.sources.feeds import FEEDS
from hazeline.sources.tables import Table
from hazeline.statements import statement

INPUT_TABLES = (
    *tables.BASE_TABLES,
    tables.INCOMING_CITIES,
    tables.FEED_RESPONSES,
    *(f.updates for f in FEEDS),
)
START = datetime(2025, 11, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,4)": pa.decimal128(12, 4),
    "decimal(9,6)": pa.decimal128(9, 6),
}


def hour(offset: float) -> datetime:
    return START + timedelta(hours=offset)


def city(city_id: int, name: str | None = None, **fields) -> dict:
    location = {
        "country": "United States",
        "latitude": 40,
        "longitude": -105,
        "timezone": "America/Denver",
    }
    return {
        "city_id": city_id,
        "city_name": name or f"Town {city_id}",
        "is_active": True,
        **location,
        **fields,
    }


def air(city_id: int, offset: float, us_aqi, **fields) -> dict:
    return {
        "city_id": city_id,
        "observation_time": hour(offset),
        "us_aqi": us_aqi,
        "source": "air_quality",
        **fields,
    }


def weather(city_id: int, offset: float, **fields) -> dict:
    return {
        "city_id": city_id,
        "observation_time": hour(offset),
        "source": "weather",
        **fields,
    }


def update(update_id: int, ingest_offset: float, row: dict) -> dict:
    return {**row, "update_id": update_id, "ingested_at": hour(ingest_offset)}


def response(
    response_id: int, run_id: int, source: str, city_id: int, body: str | None, **fields
) -> dict:
    keys = {
        "response_id": response_id,
        "run_id": run_id,
        "source": source,
        "city_id": city_id,
    }
    defaults = {
        "run_at": hour(run_id),
        "attempt": 1,
        "request_url": "https://feed.example/",
        "status_code": 200,
    }
    return {**keys, **defaults, "response_json": body, **fields}


def make_hourly_body(offsets: Iterable[float], **lists) -> str:
    return json.dumps(
        {
            "hourly": {
                "time": [f"{hour(offset):%Y-%m-%dT%H:%M}" for offset in offsets],
                **lists,
            }
        }
    )


def make_alert_body(*alerts: dict) -> str:
    return json.dumps({"features": [{"properties": alert} for alert in alerts]})


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given table's schema, filling missing columns with nulls."""
    rows = list(rows)

    def build_column(name: str, sql_type: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if sql_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[sql_type])

    return pa.table(
        {name: build_column(name, sql_type) for name, sql_type in table.types.items()}
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table, rows), tables.to_ddl(table.types)
    )


def write_tables(data_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write every input table to `data_dir` as Parquet. Tables omitted from `rows` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def force_series_chunking():
    """Lower the long-series threshold to 40 rows so that small inputs are split into many chunks."""
    return patch.multiple(series, MIN_LONG_ROWS=40, MAX_LONG_ROWS=40)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the library's named SQL statement in DuckDB against the tables in `data_dir`."""
    return run_sql(data_dir, statement(name))


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    collected = [
        tuple(row) for row in rows.select(*columns).orderBy(*columns).collect()
    ]
    return collected if len(columns) > 1 else [value for (value,) in collected]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats to within 1e-9."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        diffs = {
            col: (row[col], expected_row[col])
            for col in row
            if not _values_match(row[col], expected_row[col])
        }
        assert not diffs, f"{diffs} in {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
