"""Tests for the physical plan properties that determine query scalability."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, least, lit

from hazeline.catalog import discover_queries
from hazeline.ingest.load import extract_feed_rows, resolve_calls
from hazeline.ingest.updates import deduplicate_updates, validate_updates
from hazeline.marts.live import LiveMarts
from hazeline.marts.risk import city_hourly_risk, get_latest_readings
from hazeline.operators.lookup import MAX_SALTED_KEYS, SALTS_PER_TASK, skew_safe_join
from hazeline.sources.feeds import AIR_QUALITY, ALERTS, WEATHER
from hazeline.sources.folders import scratch_space
from hazeline.sources.tables import CITIES, FEED_RESPONSES
from hazeline.sources.warehouse import read_table
from tests.support import assert_same_rows, city, run_reference_sql, make_df

QUERIES = discover_queries()
READ_ONLY_QUERIES = [
    "fetch_outcomes",
    "flatten_weather",
    "flatten_alerts",
    "scored_anomalies",
    "metric_series",
    "city_alert_context",
    "series_gaps",
    "aqi_revision_drift",
    "payload_shape_audit",
    "log_reconciliation",
    "current_city_conditions",
    "daily_top_risk_cities",
    "pollutant_hourly_profile",
    "risk_during_alerts",
    "alert_coverage_periods",
    "aqi_smoothed_forecast",
    "risk_label_changes",
]
WRITE_JOBS = [
    "ingest_all_feeds",
    "upsert_air_quality",
    "upsert_alerts",
    "city_hourly_risk",
    "shared_alert_zones",
]
NUM_ROWS = 24_000


def get_query_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def assert_only_bounded_broadcasts(plan: str) -> None:
    """Assert that only bounded lists of hot keys are broadcast. Assumes no table is below the broadcast threshold."""
    for source in re.findall(r"BroadcastExchange .*\n(?:\W*Filter .*\n)?\W*(.*)", plan):
        assert source.startswith(f"TakeOrderedAndProject(limit={MAX_SALTED_KEYS},")


@pytest.fixture
def skewed(spark, nothing_is_small):
    """Yield a factory for DataFrames where one city has half the rows. AQE is disabled so it cannot mitigate the skew."""

    def make_skewed_df(table, **column_exprs: str):
        null_columns = {
            name: lit(None).cast(data_type) for name, data_type in table.types.items()
        }
        overrides = {
            name: expr(sql)
            for name, sql in {
                "city_id": "if(id % 2 = 0, 1, id % 997)",
                **column_exprs,
            }.items()
        }
        return (
            spark.range(NUM_ROWS, numPartitions=4)
            .withColumns(null_columns | overrides)
            .select(table.columns)
            .checkpoint()
        )

    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield make_skewed_df
    spark.conf.set("spark.sql.adaptive.enabled", True)


def get_max_shuffle_partition_rows(df) -> int:
    """Return the row count of the largest shuffle partition in the physical plan."""

    def collect_partition_sizes(node) -> list[int]:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        partition_sizes = []
        if node.nodeName() == "Exchange":
            partition_sizes = [
                partition.size()
                for partition in node.execute().toJavaRDD().glom().collect()
            ]
        return partition_sizes + [
            size for child in children for size in collect_partition_sizes(child)
        ]

    return max(collect_partition_sizes(df._jdf.queryExecution().executedPlan()))


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_unbounded_broadcast_cross_join_single_partition_or_python_udf(
    spark, small_data_dir, nothing_is_small, name
):
    plan = get_query_plan(QUERIES[name](spark, small_data_dir))
    assert not re.search("NestedLoop|Cartesian|SinglePartition|Python|Pandas", plan)
    assert_only_bounded_broadcasts(plan)


@pytest.mark.parametrize("name", WRITE_JOBS)
def test_write_jobs_are_correct_and_scalable_without_table_broadcasts(
    spark, awkward_dir, nothing_is_small, monkeypatch, name
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_reference_sql(awkward_dir, name)
    )
    assert plans and not re.search(
        "NestedLoop|Cartesian|SinglePartition|Python|Pandas", "".join(plans)
    )
    assert_only_bounded_broadcasts("".join(plans))


def test_hot_city_key_does_not_skew_shuffle_partitions(spark, skewed):
    cities_df = make_df(spark, CITIES, map(city, range(900)))
    time_expr = "timestampadd(HOUR, id, TIMESTAMP_NTZ '2025-01-01')"
    responses_df = skewed(
        FEED_RESPONSES,
        response_id="id",
        run_id="id div 2",
        source="'weather'",
        attempt="1",
    )
    air_df, weather_df = (
        skewed(feed.table, observation_time=time_expr)
        for feed in (AIR_QUALITY, WEATHER)
    )
    updates_by_feed = {
        AIR_QUALITY: skewed(
            AIR_QUALITY.updates, update_id="id", observation_time=time_expr
        ),
        ALERTS: skewed(
            ALERTS.updates, update_id="id", alert_id="if(id % 3 = 0, NULL, string(id))"
        ),
    }
    with scratch_space(spark) as scratch:
        deduplicated_dfs = [
            deduplicate_updates(
                validate_updates(u, cities_df, f.table, scratch), f.table
            )
            for f, u in updates_by_feed.items()
        ]
        for df in (
            resolve_calls(responses_df, cities_df),
            city_hourly_risk(air_df, weather_df, cities_df),
            *deduplicated_dfs,
        ):
            assert get_max_shuffle_partition_rows(df) < 0.25 * NUM_ROWS
    assert (
        get_max_shuffle_partition_rows(responses_df.join(cities_df, "city_id"))
        > 0.5 * NUM_ROWS
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, nothing_is_small, how):
    df = spark.range(3000).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN 99 WHEN 2 THEN id END AS key"
    )
    lookup_df = spark.range(40).selectExpr("nullif(id div 2, 0) AS key", "id AS value")
    assert_same_rows(
        skew_safe_join(df, lookup_df, "key", ["id"], how),
        df.join(lookup_df, "key", how),
    )


def test_lookup_row_replication_is_bounded_for_hot_keys(spark, skewed):
    df = spark.range(1_000_000).withColumn("key", least("id", lit(1)))
    plan_node = (
        skew_safe_join(df, spark.range(1, 2).toDF("key"), "key", ["id"])
        ._jdf.queryExecution()
        .executedPlan()
    )
    while plan_node.nodeName() != "SortMergeJoin":
        plan_node = plan_node.children().head()
    assert plan_node.right().execute().count() == SALTS_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_latest_readings_apply_window_group_limit_before_shuffle(spark, small_data_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_query_plan(get_latest_readings(LiveMarts.of(spark, small_data_dir).air)),
    )


@pytest.mark.parametrize(
    "name", ["risk_ranking", "alert_ranking", "city_forecast", "city_names"]
)
def test_no_sort_or_shuffle_after_row_numbering(spark, small_data_dir, name):
    assert not re.search(
        "Sort|Exchange", get_query_plan(QUERIES[name](spark, small_data_dir))
    )


@pytest.mark.parametrize("mart", [LiveMarts.anomalies, LiveMarts.forecast])
def test_rolling_mart_uses_single_window_and_prunes_unused_columns(
    spark, small_data_dir, mart
):
    mart_df = mart(LiveMarts.of(spark, small_data_dir))
    assert get_query_plan(mart_df).count(" Window ") == 1
    read_schemas = "".join(
        re.findall("ReadSchema: .*", get_query_plan(mart_df, "formatted"))
    )
    assert "wind_speed_10m" in read_schemas and "surface_pressure" not in read_schemas


def test_city_name_lookup_pushes_filter_down_to_every_scan(spark, small_data_dir):
    filters = re.findall(
        "PushedFilters: .*",
        get_query_plan(QUERIES["city_history"](spark, small_data_dir), "formatted"),
    )
    assert len(filters) == 3 and all(
        re.search(r"(In|EqualTo)\(city_id", pushed_filter) for pushed_filter in filters
    )


@pytest.mark.parametrize(
    ("name", "passes"), [("fetch_outcomes", 1), ("flatten_weather", 2)]
)
def test_payload_is_parsed_once_for_validation_and_once_for_extraction(
    spark, small_data_dir, name, passes
):
    assert (
        get_query_plan(QUERIES[name](spark, small_data_dir)).count("from_json(")
        == passes
    )


def test_loaded_response_is_not_revalidated(spark, small_data_dir):
    responses_df = read_table(spark, small_data_dir, FEED_RESPONSES).withColumn(
        "city_name", lit("Aston")
    )
    assert (
        get_query_plan(extract_feed_rows(responses_df, WEATHER)).count("from_json(")
        == 1
    )
