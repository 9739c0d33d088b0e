"""Cluster cities with similar daily AQI profiles, such as night smog or afternoon peaks."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, hour, lit, try_divide, when

from hazeline.learning.features import feature_array, vectorise_features
from hazeline.marts.risk import readings
from hazeline.sources.folders import checkpoint_rows

# One column per six-hour period of the day, starting at midnight.
RATIO_COLUMNS = ("night_ratio", "morning_ratio", "afternoon_ratio", "evening_ratio")


def compute_daily_profiles(air: DataFrame) -> DataFrame:
    """Compute each city's mean AQI per six-hour period of the day as a ratio to its overall mean.

    Only cities with readings in every period and a positive overall mean are included.
    """

    def mean(aqi: Column) -> Column:
        return try_divide(F.sum(aqi).cast("double"), count(aqi))

    aqi = col("us_aqi")
    period = floor(hour("observation_time") / 6)
    ratios = [
        try_divide(mean(when(period == i, aqi)), mean(aqi)).alias(name)
        for i, name in enumerate(RATIO_COLUMNS)
    ]
    profiles_df = (
        readings(air).groupBy("city_id").agg(mean(aqi).alias("overall"), *ratios)
    )
    return profiles_df.filter("overall > 0").drop("overall").dropna()


def cluster_cities(air: DataFrame, num_clusters: int = 4, seed: int = 7) -> DataFrame:
    """Return each city's daily profile with its zero-based k-means cluster id in ``segment``."""
    profiles_df = checkpoint_rows(compute_daily_profiles(air))
    if profiles_df.isEmpty():
        return profiles_df.withColumn("segment", lit(0))
    features_df = vectorise_features(
        profiles_df.select("*", feature_array([col(name) for name in RATIO_COLUMNS]))
    )
    # The default block solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=50,
        tol=1e-3,
        solver="row",
        predictionCol="segment",
    ).fit(features_df)
    return model.transform(features_df).drop("features")
