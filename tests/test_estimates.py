"""Tests that compare sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import sqrt

import pytest

from hazeline.analytics.pollutants import QUANTILES
from hazeline.analytics.queries import approx_pollutant_percentiles
from hazeline.marts.live import LiveMarts
from hazeline.quality.monitors import most_revised_cities, estimate_update_coverage
from hazeline.quality.queries import approx_update_coverage
from hazeline.reports.queries import sample_anomaly_chart
from hazeline.reports.risk import anomaly_chart_sample
from tests.support import assert_same_rows, run_reference_sql, values


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = run_reference_sql(folder, "ordered_daily_values").to_pylist()
    values_by_group = {
        (group["country"], group["day"], group["metric"]): group["ordered"]
        for group in exact
    }
    estimates = approx_pollutant_percentiles(spark, folder).collect()
    assert sorted(row[:3] for row in estimates) == sorted(values_by_group)
    for row in estimates:
        sorted_values, n = values_by_group[row[:3]], row.reading_count
        assert n == len(sorted_values) and row.p50 <= row.p90 <= row.p98
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(sorted_values, row[name]) + 1,
                bisect_right(sorted_values, row[name]) + 1,
            )
            assert any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)


def test_coverage_is_exact_below_sketch_capacity(spark, folder):
    assert_same_rows(
        approx_update_coverage(spark, folder),
        run_reference_sql(folder, "exact_update_coverage"),
    )


def test_large_coverage_estimates_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    updates_df = spark.range(200_000).selectExpr(
        "id div 2 AS city_id",
        "make_timestamp_ntz(2025, 11, 1, int(id % 2), 0, 0) AS observation_time",
        "TIMESTAMP_NTZ '2025-11-01 12:00:00' AS ingested_at",
    )
    baseline, with_duplicates = (
        estimate_update_coverage({"weather": df})
        .select("approx_cities", "approx_city_hours")
        .first()
        for df in (updates_df.coalesce(1), updates_df.union(updates_df).repartition(7))
    )
    assert baseline == with_duplicates and tuple(baseline) == pytest.approx(
        (100_000, 200_000), rel=0.05
    )


def test_most_revised_cities_includes_city_at_exact_frequency_threshold(spark):
    updates_df = spark.range(1_010).selectExpr(
        "CASE WHEN id < 2 THEN 0 WHEN id < 1000 THEN id END AS city_id"
    )
    assert values(
        most_revised_cities(updates_df), "city_id", "approx_rows", "total_rows"
    ) == [(0, 2, 1_000)]


def test_chart_keeps_all_anomalies_and_samples_other_rows_deterministically(
    spark, folder
):
    scored = run_reference_sql(folder, "scored_anomalies").to_pylist()
    is_anomaly = {
        (row["city_id"], row["observation_time"]): row["is_aqi_anomaly"]
        for row in scored
    }
    sample_df = sample_anomaly_chart(spark, folder)
    weights = {
        row[:2]: row[2]
        for row in values(sample_df, "city_id", "observation_time", "sample_weight")
    }

    assert all(
        weight == (1 if is_anomaly[key] else 100) for key, weight in weights.items()
    )
    assert {key for key, flagged in is_anomaly.items() if flagged} <= weights.keys()
    eligible, sampled = (
        Counter(key[1].date() for key in keys if not is_anomaly[key])
        for keys in (is_anomaly, weights)
    )
    for n, sample_size in [
        (eligible.total(), sampled.total()),
        *((eligible[day], sampled[day]) for day in eligible),
    ]:
        assert abs(sample_size - 0.01 * n) <= 0.5 * sqrt(n) + 3
    assert_same_rows(
        anomaly_chart_sample(LiveMarts.of(spark, folder).anomalies().repartition(5)),
        sample_df,
    )
