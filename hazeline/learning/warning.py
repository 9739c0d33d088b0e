"""Logistic regression early-warning model for the probability of unhealthy air in a city six hours ahead."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import avg, col, count, count_if, lag, lit, log

from hazeline.functions.bands import UNHEALTHY_ABOVE
from hazeline.functions.times import at
from hazeline.learning.features import (
    WEATHER_RANGES,
    clip,
    daily_fourier_terms,
    feature_array,
    build_hourly_inputs,
    vectorise_features,
)
from hazeline.marts.risk import filter_known_cities, readings
from hazeline.operators.series import profile_city_series
from hazeline.sources.folders import checkpoint_rows
from hazeline.sources.tables import HOUR_KEY

LEAD_HOURS = 6
_HOURS_PER_DAY = 24


def build_warning_examples(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Build one example with point-in-time features for each reading that has another six hours later."""
    level = col("level")

    def build_window_features(window: WindowSpec) -> dict[str, Column]:
        return {
            "recent_mean": avg(level).over(window.rowsBetween(-2, 0)),
            "day_mean": avg(level).over(window.rowsBetween(1 - _HOURS_PER_DAY, 0)),
            "trend": level - lag(level, 2).over(window),
            "yesterdays_move": lag(level, _HOURS_PER_DAY - LEAD_HOURS).over(window)
            - lag(level, _HOURS_PER_DAY).over(window),
        }

    hourly_df = build_hourly_inputs(air, weather).withColumn(
        "level", log(clip(col("aqi"), 1, 500) / UNHEALTHY_ABOVE)
    )
    feature_columns = [
        "level",
        "recent_mean",
        "day_mean",
        "trend",
        "yesterdays_move",
        *WEATHER_RANGES,
    ]
    features = feature_array([*map(col, feature_columns), *daily_fourier_terms()])
    features_df = (
        profile_city_series(air)
        .look_back(hourly_df, _HOURS_PER_DAY, build_window_features)
        .select(*HOUR_KEY, "us_aqi", features)
    )
    labels_df = readings(air).selectExpr(
        "city_id",
        f"observation_time - INTERVAL {LEAD_HOURS} HOURS AS observation_time",
        f"us_aqi > {UNHEALTHY_ABOVE} AS unhealthy_in_6h",
    )
    return features_df.join(labels_df.hint("merge"), list(HOUR_KEY))


def learned_warning(
    air: DataFrame, weather: DataFrame, cities: DataFrame, hold_out_from: datetime
) -> DataFrame:
    """Train on examples whose label is known before ``hold_out_from`` and score the holdout period.

    Unless the training set contains both classes, every example gets the Laplace-smoothed positive rate.
    """
    examples_df = vectorise_features(
        checkpoint_rows(
            filter_known_cities(build_warning_examples(air, weather), cities)
        )
    )
    observation_time = col("observation_time")
    train_df = examples_df.filter(
        observation_time < at(hold_out_from - timedelta(hours=LEAD_HOURS))
    )
    holdout_df = examples_df.filter(observation_time >= at(hold_out_from))

    total_count, unhealthy_count = train_df.agg(
        count("*"), count_if("unhealthy_in_6h")
    ).first()
    if 0 < unhealthy_count < total_count:
        labelled_df = train_df.withColumn(
            "label", col("unhealthy_in_6h").cast("double")
        )
        holdout_df = (
            LogisticRegression(regParam=1e-3, maxIter=15, tol=1e-4)
            .fit(labelled_df)
            .transform(holdout_df)
        )
        probability = vector_to_array("probability")[1]
    else:
        probability = lit((unhealthy_count + 1) / (total_count + 2))
    return holdout_df.select(
        *HOUR_KEY, "us_aqi", "unhealthy_in_6h", probability.alias("probability")
    )
