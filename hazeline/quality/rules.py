"""Declarative not-null, uniqueness and foreign-key rules, which Parquet itself does not enforce."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from hazeline.ingest.cities import CITY_NATURAL_KEY, REQUIRED_FIELDS
from hazeline.marts import tables as marts
from hazeline.marts.build import register_models
from hazeline.sources.feeds import FEEDS
from hazeline.sources.tables import HOUR_KEY, INCOMING_CITIES, Table
from hazeline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableRules:
    """A table's not-null columns and the columns that form its unique key."""

    not_null: tuple[str, ...]
    unique: tuple[str, ...] = ()


# Data tests for the staging views and marts.
MODEL_RULES = {
    "stg_cities": TableRules(("city_id", "city_name", "country"), unique=("city_id",)),
    "stg_weather_hourly": TableRules(HOUR_KEY),
    "stg_air_quality_hourly": TableRules(HOUR_KEY),
    marts.HOURLY_RISK.name: TableRules(HOUR_KEY),
    marts.LATEST_RISK.name: TableRules(HOUR_KEY, unique=("city_id",)),
    marts.BI_SUMMARY.name: TableRules(
        ("city_id", "city_name", "latest_observation_time"), unique=("city_id",)
    ),
    marts.BI_TRENDS.name: TableRules((*HOUR_KEY, "city_name")),
    marts.ANOMALIES.name: TableRules((*HOUR_KEY, "us_aqi", "is_aqi_anomaly")),
    marts.FORECAST.name: TableRules((*HOUR_KEY, "us_aqi")),
    marts.CITY_ALERTS.name: TableRules(
        (
            "city_id",
            "city_name",
            "active_alert_count",
            "highest_alert_severity",
            "has_active_alert",
        ),
        unique=("city_id",),
    ),
}

# Target table constraints that deliveries are validated against.
DELIVERY_RULES = {
    INCOMING_CITIES.name: TableRules(REQUIRED_FIELDS, unique=CITY_NATURAL_KEY),
    **{
        feed.updates.name: TableRules(feed.table.key, unique=feed.table.key)
        for feed in FEEDS
    },
}

LAST_TEST_RESULTS = Table(
    "last_test_results",
    {
        "model_name": "string",
        "column_name": "string",
        "test_name": "string",
        "rows_checked": "bigint",
        "failures": "bigint",
        "passed": "boolean",
    },
)


class DataTestsFailed(RuntimeError):
    """At least one data test failed. ``results`` holds the outcome of every test."""

    def __init__(self, message: str, results: DataFrame):
        super().__init__(message)
        self.results = results


def check_rules(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules]
) -> DataFrame:
    """Return one row per rule with its failure count, scanning each table once.

    A not-null rule counts rows. A uniqueness rule counts duplicated key values, ignoring keys
    that contain a null.
    """
    results = reduce(
        DataFrame.unionByName,
        [
            _check_table(name, tables[name], table_rules)
            for name, table_rules in rules.items()
        ],
    )
    return results.withColumn("passed", col("failures") == 0)


def run_data_tests(warehouse: Warehouse, strict: bool = True) -> DataFrame:
    """Run every data test on the built models, save the results to the warehouse and return them.

    Failures raise :class:`DataTestsFailed`, or are only logged if ``strict`` is off.
    """
    rule_results = check_rules(register_models(warehouse), MODEL_RULES)
    results = warehouse.replace(
        LAST_TEST_RESULTS, rule_results.withColumnRenamed("table_name", "model_name")
    )
    if failed := results.filter("NOT passed").collect():
        names = sorted(
            f"{row.test_name}({row.model_name}.{row.column_name})" for row in failed
        )
        message = f"data tests failed: {', '.join(names)}"
        if strict:
            raise DataTestsFailed(message, results)
        log.error(message)
    return results


def find_orphan_rows(tables: Mapping[str, DataFrame], cities: DataFrame) -> DataFrame:
    """Count the rows per table for each ``city_id`` that has no match in ``cities``."""
    city_id_dfs = [
        df.select(lit(name).alias("table_name"), "city_id")
        for name, df in tables.items()
    ]
    row_counts = (
        reduce(DataFrame.union, city_id_dfs)
        .dropna()
        .groupBy("table_name", "city_id")
        .count()
    )
    orphans = row_counts.join(cities, "city_id", "left_anti")
    return orphans.selectExpr("table_name", "city_id", "count AS row_count")


def _check_table(name: str, df: DataFrame, rules: TableRules) -> DataFrame:
    count_exprs = [
        "count(*) AS n",
        *[f"count_if({column} IS NULL) AS null_{column}" for column in rules.not_null],
    ]
    failure_exprs = {
        (column, "not_null"): f"sum(null_{column})" for column in rules.not_null
    }
    if rules.unique:
        key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in rules.unique)
        failure_exprs[",".join(rules.unique), "unique"] = (
            f"count_if(n > 1 AND {key_not_null})"
        )
    result_exprs = [
        f"struct('{name}' AS table_name, '{column}' AS column_name, '{test}' AS test_name, "
        f"coalesce(sum(n), 0) AS rows_checked, coalesce({failure_expr}, 0) AS failures)"
        for (column, test), failure_expr in failure_exprs.items()
    ]
    counts_by_key = df.groupBy(*rules.unique).agg(*map(expr, count_exprs))
    return counts_by_key.selectExpr(f"inline(array({', '.join(result_exprs)}))")
