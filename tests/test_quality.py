"""Tests that data quality checks fail on invalid data."""

import pytest
from pyspark.sql.functions import lit

from hazeline.marts.build import build_marts
from hazeline.marts.tables import ANOMALIES
from hazeline.quality.rules import DataTestsFailed, run_data_tests
from hazeline.sources.warehouse import Warehouse
from tests.support import air, city, hour, values, write_tables


def test_all_rules_run_and_only_violated_rules_fail(spark, tmp_path, caplog):
    cities = [
        city(1),
        city(2),
        city(2),
        city(2),
        city(3, country=None),
        city(4, country=""),
    ]
    warehouse = Warehouse.branch(
        spark, write_tables(tmp_path, cities=cities, air_quality_hourly=[air(1, 0, 10)])
    )
    build_marts(warehouse, hour(0))
    warehouse.append(
        ANOMALIES, warehouse.read(ANOMALIES).withColumn("is_aqi_anomaly", lit(None))
    )

    with pytest.raises(
        DataTestsFailed, match=r"unique\(stg_cities.city_id\)"
    ) as exc_info:
        run_data_tests(warehouse)
    results_df = exc_info.value.results
    assert results_df.count() == 33
    assert values(
        results_df.filter("NOT passed"),
        "model_name",
        "column_name",
        "test_name",
        "failures",
    ) == [
        ("mart_aqi_anomalies", "is_aqi_anomaly", "not_null", 1),
        ("mart_city_weather_alerts", "city_id", "unique", 1),
        ("stg_cities", "city_id", "unique", 1),
        ("stg_cities", "country", "not_null", 1),
    ]
    assert (
        run_data_tests(warehouse, strict=False).count() == 33
        and "data tests failed" in caplog.text
    )
