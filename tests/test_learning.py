"""Tests for model performance on held-out data and for data leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from hazeline.functions.times import at
from hazeline.learning import queries
from hazeline.learning.forecast import learned_forecast
from hazeline.learning.segments import RATIO_COLUMNS, cluster_cities
from hazeline.learning.warning import learned_warning
from hazeline.marts.live import LiveMarts
from hazeline.sources.tables import (
    AIR_MEASURES,
    AIR_QUALITY_HOURLY,
    CITIES,
    HOUR_KEY,
    WEATHER_HOURLY,
)
from tests.support import (
    air,
    assert_same_rows,
    city,
    run_reference_sql,
    make_df,
    hour,
    values,
)


def test_forecast_outperforms_moving_average_baseline(spark, data_dir):
    predictions_df = queries.learned_aqi_forecast(spark, data_dir)
    assert_same_rows(
        predictions_df.drop("predicted_aqi"),
        run_reference_sql(data_dir, "held_out_readings"),
    )
    model_mae, baseline_mae = predictions_df.selectExpr(
        "avg(abs(predicted_aqi - us_aqi))", "avg(abs(forecast_aqi_baseline - us_aqi))"
    ).first()
    assert model_mae <= 0.6 * baseline_mae


def test_warning_model_meets_minimum_roc_auc(spark, data_dir):
    warnings_df = queries.learned_unhealthy_air_warning(spark, data_dir)
    assert_same_rows(
        warnings_df.drop("probability"),
        run_reference_sql(data_dir, "held_out_outcomes"),
    )
    scored_pdf = warnings_df.toPandas()
    positive_ranks = scored_pdf.probability.rank()[scored_pdf.unhealthy_in_6h]
    num_negatives = (~scored_pdf.unhealthy_in_6h).sum()
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / num_negatives
    assert roc_auc >= 0.85


def test_models_produce_valid_output_on_edge_case_data(
    spark, awkward_dir, short_pieces
):
    predictions_df = queries.learned_aqi_forecast(spark, awkward_dir)
    assert_same_rows(
        predictions_df.drop("predicted_aqi"),
        run_reference_sql(awkward_dir, "held_out_readings"),
    )
    assert np.isfinite(values(predictions_df, "predicted_aqi")).all()
    warnings_df = queries.learned_unhealthy_air_warning(spark, awkward_dir)
    assert_same_rows(
        warnings_df.drop("probability"),
        run_reference_sql(awkward_dir, "held_out_outcomes"),
    )
    assert all(
        0 <= probability <= 1 for probability in values(warnings_df, "probability")
    )
    segments_df = queries.learned_city_segments(spark, awkward_dir)
    assert_same_rows(
        segments_df.drop("segment"), run_reference_sql(awkward_dir, "daily_aqi_shapes")
    )


@pytest.mark.parametrize(
    ("model", "output", "first_unknown_hour"),
    [(learned_forecast, "predicted_aqi", 0), (learned_warning, "probability", 1)],
)
def test_future_data_does_not_leak_into_predictions(
    spark, data_dir, model, output, first_unknown_hour
):
    marts = LiveMarts.of(spark, data_dir)
    time_col = col("observation_time")
    shift = when(time_col >= at(hour(first_unknown_hour)), 150).otherwise(0)
    perturbed_df = marts.air.withColumns(
        {name: col(name) + shift for name in AIR_MEASURES}
    )
    expected_df, actual_df = (
        model(air_df, marts.weather, marts.cities, hour(0))
        .where(time_col == at(hour(0)))
        .select(*HOUR_KEY, output)
        for air_df in (marts.air, perturbed_df)
    )
    assert not expected_df.isEmpty()
    assert_same_rows(actual_df, expected_df)


def test_models_fall_back_without_training_data(spark, empty_dir):
    air_df = make_df(spark, AIR_QUALITY_HOURLY, [air(1, 0, 10), air(1, 6, 200)])
    weather_and_cities = make_df(spark, WEATHER_HOURLY, []), make_df(
        spark, CITIES, [city(1)]
    )
    assert values(
        learned_forecast(air_df, *weather_and_cities, hour(0)), "predicted_aqi"
    ) == [10]
    assert values(
        learned_warning(air_df, *weather_and_cities, hour(0)), "probability"
    ) == [0.5]
    assert queries.learned_city_segments(spark, empty_dir).isEmpty()


def test_forecast_handles_constant_history(spark):
    air_df = make_df(
        spark, AIR_QUALITY_HOURLY, [air(1, offset, 10) for offset in (-48, -24, 0, 6)]
    )
    weather_and_cities = make_df(spark, WEATHER_HOURLY, []), make_df(
        spark, CITIES, [city(1)]
    )
    assert values(
        learned_forecast(air_df, *weather_and_cities, hour(0)), "predicted_aqi"
    ) == [10, 10]


def test_city_clusters_are_compact_and_stable(spark, data_dir):
    cities_pdf = queries.learned_city_segments(spark, data_dir).toPandas()
    features = cities_pdf[list(RATIO_COLUMNS)].to_numpy()
    centroids = cities_pdf.groupby("segment")[list(RATIO_COLUMNS)].mean()
    assigned_sq_dist = (
        (features - centroids.loc[cities_pdf.segment].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )
    assert set(cities_pdf.segment) <= {0, 1, 2, 3} and len(cities_pdf) >= 50
    assert np.mean(assigned_sq_dist <= nearest_sq_dist) >= 0.95
    assert (
        assigned_sq_dist.sum() <= 0.6 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_clustering_groups_identical_profiles_and_excludes_incomplete_cities(spark):
    aqi_by_city = {
        1: [10, 20, 30, 40],
        2: [1, 2, 3, 4],
        3: [9, 9, None, 9],
        4: [-5, 1, 1, 3],
    }
    rows = [
        air(city_id, 6 * period + 5, aqi)
        for city_id, readings in aqi_by_city.items()
        for period, aqi in enumerate(readings)
    ]
    segments = values(
        cluster_cities(make_df(spark, AIR_QUALITY_HOURLY, rows)),
        "city_id",
        *RATIO_COLUMNS,
        "segment"
    )
    assert segments == [
        pytest.approx((city_id, 0.4, 0.8, 1.2, 1.6, 0)) for city_id in (1, 2)
    ]
