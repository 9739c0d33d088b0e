"""Tests comparing the generic operators with brute-force implementations on skewed data."""

from random import Random
from statistics import mean, median

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc

from hazeline.operators.components import find_connected_components
from hazeline.operators.intervals import aggregate_within_intervals, merge_intervals
from hazeline.operators.median import compute_exact_summary
from hazeline.operators.ranking import (
    last_n_per_key,
    with_global_row_number,
    with_surrogate_ids,
)
from hazeline.operators.series import CHUNK_COLUMN, Series, with_range_window
from tests.support import hour, values

keyed_positions = st.tuples(st.integers(1, 3), st.integers(-15, 15))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test data stays in multiple shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.sets(keyed_positions, min_size=12),
    cuts=st.sets(keyed_positions, min_size=3, max_size=20),
    depth=st.integers(1, 5),
)
def test_series_results_are_independent_of_chunk_boundaries(spark, rows, cuts, depth):
    series = Series(("key",), ("step",)).cut_at(
        spark.createDataFrame(list(cuts), "key int, step int")
    )
    df = spark.createDataFrame(
        [(*row, row[1] * 7 % 11) for row in rows], "key int, step int, value int"
    )
    windowed_df = series.look_back(
        df,
        depth,
        lambda w: {"seen": collect_list("step").over(w.rowsBetween(-depth, -1))},
    )

    expected = []
    for key, step in sorted(rows):
        prior_steps = sorted(
            other_step
            for other_key, other_step in rows
            if other_key == key and other_step < step
        )
        expected.append(
            (
                key,
                step,
                prior_steps[-depth:],
                (
                    sum(other_step * 7 % 11 for other_step in prior_steps)
                    if prior_steps
                    else None
                ),
            )
        )
    assert (
        values(
            series.accumulate(windowed_df, F.sum, "value", "total"),
            "key",
            "step",
            "seen",
            "total",
        )
        == expected
    )


def test_only_long_series_are_chunked_and_chunks_are_balanced(spark):
    df = spark.range(300_000).selectExpr(
        "if(id < 100000, 0, id div 100) AS key", "id * id AS step"
    )
    series = Series.measure(df, ["key"], ["step"])
    assert values(
        series.in_pieces(df).filter(col(CHUNK_COLUMN) > 0).select("key").distinct(),
        "key",
    ) == [0]
    assert (
        series.in_pieces(df)
        .groupBy("key", CHUNK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 20_000
    )
    assert not Series.measure(df.filter("key > 0"), ["key"], ["step"]).is_cut


def test_chunk_size_is_bounded_regardless_of_chunk_count(spark, short_pieces):
    df = spark.range(900_000).selectExpr(
        "if(id < 800000, 0, id div 200) AS key", "id AS step"
    )
    series = Series.measure(df, ["key"], ["step"])
    assert series.most_cuts > 55_000
    assert (
        series.in_pieces(df)
        .groupBy("key", CHUNK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 40
    )


def test_range_window_spans_chunk_boundaries(spark):
    times = Random(1).sample(range(-100, 100), 120)
    df = spark.createDataFrame([(1, time) for time in times], "key int, clock bigint")
    counts_df = with_range_window(
        df,
        ["key"],
        col("clock"),
        3,
        lambda window: {"n": count("*").over(window.rangeBetween(-3, -1))},
    )
    assert values(counts_df, "clock", "n") == [
        (t, sum(t - 3 <= other < t for other in times)) for t in sorted(times)
    ]


def test_global_row_numbers_are_contiguous_across_partitions(spark, many_partitions):
    df = (
        spark.range(5_000)
        .selectExpr("id", "if(id < 2000, 100, id * 37 % 100) AS score")
        .repartition(5)
    )
    expected = sorted(values(df, "score", "id"), key=lambda row: (-row[0], row[1]))
    ranked_df = with_global_row_number(df, [desc("score"), "id"])
    assert ranked_df.rdd.getNumPartitions() > 1
    assert values(ranked_df, "position", "score", "id") == [
        (n, *row) for n, row in enumerate(expected, 1)
    ]


def test_surrogate_ids_are_unique_and_deterministic(spark):
    first_df, second_df = (
        with_surrogate_ids(spark.range(40_000).repartition(n), ["id"], "new", after=77)
        for n in (1, 7)
    )
    ids = values(first_df, "new")
    assert len(set(ids)) == 40_000 and ids[0] > 77
    assert first_df.exceptAll(second_df).isEmpty()


def test_last_n_per_key_treats_null_as_smallest(spark):
    df = spark.createDataFrame([(1, None), (1, -5), (2, None)], "key int, version int")
    assert values(last_n_per_key(df, ["key"], ["version"]), "key", "version") == [
        (1, -5),
        (2, None),
    ]


def test_interval_aggregation_matches_brute_force_for_any_length(spark, short_pieces):
    rng = Random(2)

    def make_random_timestamp():
        return hour(rng.choice([1e-9, 1, 50, 5_000, 40_000]) * rng.randint(-99, 99))

    points = [
        (rng.choice([1, 1, 1, 2]), make_random_timestamp(), rng.randint(-99, 99))
        for _ in range(600)
    ]
    bounds = [None, *(make_random_timestamp() for _ in range(900))] + [None] * 50
    intervals = [
        (n, rng.choice([1, 1, 2, 3, None]), rng.choice(bounds), rng.choice(bounds))
        for n in range(400)
    ]
    aggregated_df = aggregate_within_intervals(
        spark.createDataFrame(
            intervals, "id int, key int, start timestamp_ntz, end timestamp_ntz"
        ),
        "start",
        "end",
        spark.createDataFrame(
            points, "key int, time timestamp_ntz, total int"
        ).withColumn("peak", col("total")),
        "time",
        "key",
        {"total": F.sum, "peak": F.max},
    )

    def brute_force_aggregate(interval_id, key, start, end):
        matched_values = [
            v
            for k, t, v in points
            if k == key and (start is None or start <= t) and (end is None or t < end)
        ]
        return (
            (interval_id, sum(matched_values), max(matched_values))
            if matched_values
            else (interval_id, None, None)
        )

    assert values(aggregated_df, "id", "total", "peak") == [
        brute_force_aggregate(*interval) for interval in intervals
    ]


def test_interval_aggregation_avoids_join_explosion_on_dense_points(spark):
    def make_timestamp_sql(micros: str) -> str:
        return (
            f"TIMESTAMP_NTZ '2025-11-01 00:00:00' + INTERVAL 1 MICROSECOND * ({micros})"
        )

    # A naive range join of these inputs would produce ten billion rows.
    points_df = spark.range(400_000).selectExpr(
        "1 AS key", f"{make_timestamp_sql('id')} AS time", "1 AS n", "id AS peak"
    )
    intervals_df = spark.range(50_000).selectExpr(
        "id",
        "1 AS key",
        f"{make_timestamp_sql('id')} AS a",
        f"{make_timestamp_sql('id + 200000')} AS b",
    )
    aggregated_df = aggregate_within_intervals(
        intervals_df, "a", "b", points_df, "time", "key", {"n": F.sum, "peak": F.max}
    )
    assert aggregated_df.filter("n = 200000 AND peak = id + 199999").count() == 50_000


def test_long_interval_merges_intervals_across_chunks(spark, short_pieces):
    disjoint_intervals = [(1, hour(3 * n), hour(3 * n + 1), 1) for n in range(200)]
    intervals = [
        *disjoint_intervals,
        (1, hour(4), hour(450), 1),
        (2, hour(0), hour(1), 1),
        (2, hour(0), hour(1), 1),
    ]
    df = spark.createDataFrame(
        intervals, "key int, start timestamp_ntz, end timestamp_ntz, n int"
    )
    expected = [
        disjoint_intervals[0],
        (1, hour(3), hour(451), 151),
        *disjoint_intervals[151:],
        (2, hour(0), hour(1), 2),
    ]
    assert (
        values(
            merge_intervals(df, "key", "start", "end", {"n": F.sum}),
            "key",
            "start",
            "end",
            "n",
        )
        == expected
    )


def test_exact_summary_with_middle_values_in_different_buckets(spark):
    rng = Random(3)
    groups = {
        1: [rng.randint(-500, 500) for _ in range(1_000)],
        2: [5, 995],
        3: [7],
        4: [-1, -1, 0, 0],
        5: [3, 3, 3, 250, 900],
    }
    rows = [
        (key, value) for key, group in groups.items() for value in [*group, None]
    ] + [(6, None)]
    summary_df = compute_exact_summary(
        spark.createDataFrame(rows, "key int, value int"), ["key"], "value"
    )
    expected = [
        (key, len(g), pytest.approx(mean(g)), median(g), max(g))
        for key, g in groups.items()
    ]
    assert values(summary_df, "key", "count", "mean", "median", "max") == expected


def test_connected_components_of_long_chain_and_star_graph(spark, many_partitions):
    chain = Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2_000, leaf) for leaf in range(1_000, 1_200)),
        (5_000, 5_000),
        (-1, -2),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges + edges[:9], "a bigint, b bigint")
    )
    expected = [
        (-1, -2),
        *((node, 0) for node in range(1, 300)),
        *((n, 1_000) for n in [*range(1_001, 1_200), 2_000]),
    ]
    assert values(components_df, "node", "root") == expected
