"""What-if analysis of how pending updates or a different threshold would affect risk scores. Nothing is written."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, isnotnull, struct, when

from hazeline.functions.bands import risk_label
from hazeline.functions.scoring import HEAT_FROM, risk_score
from hazeline.operators.lookup import skew_safe_join
from hazeline.operators.ranking import last_n_per_key
from hazeline.sources.tables import HOUR_KEY

_AIR_SCORE_COLUMNS = ("us_aqi", "pm2_5", "uv_index")
_WEATHER_SCORE_COLUMNS = ("apparent_temperature", "wind_speed_10m")
_COMPARISON_COLUMNS = ("old_score", "old_label", "new_score", "new_label")


def risk_label_changes(
    air: DataFrame,
    weather: DataFrame,
    cities: DataFrame,
    air_updates: DataFrame,
    weather_updates: DataFrame,
) -> DataFrame:
    """Return the city-hours that merging the updates would insert or move to another risk label.

    Only updated hours are scored, and all four hourly inputs are shuffled once, on the same join key.
    """

    def pack_measures(
        df: DataFrame, measures: tuple[str, ...], struct_name: str
    ) -> DataFrame:
        return df.select(*HOUR_KEY, struct(*measures).alias(struct_name)).hint("merge")

    def get_latest_updates(updates: DataFrame) -> DataFrame:
        return last_n_per_key(
            updates.dropna(subset=list(HOUR_KEY)),
            HOUR_KEY,
            ["ingested_at", "update_id"],
        )

    join_keys = list(HOUR_KEY)
    updated_hours = (
        pack_measures(get_latest_updates(air_updates), _AIR_SCORE_COLUMNS, "new_air")
        .join(
            pack_measures(
                get_latest_updates(weather_updates),
                _WEATHER_SCORE_COLUMNS,
                "new_weather",
            ),
            join_keys,
            "full",
        )
        .join(pack_measures(air, _AIR_SCORE_COLUMNS, "old_air"), join_keys, "left")
        .join(
            pack_measures(weather, _WEATHER_SCORE_COLUMNS, "old_weather"),
            join_keys,
            "left",
        )
        .withColumns(
            {
                f"new_{feed}": coalesce(f"new_{feed}", f"old_{feed}")
                for feed in ("air", "weather")
            }
        )
    )

    def compute_score(version: str) -> Column:
        hourly_score = risk_score(
            **{name: f"{version}_air.{name}" for name in _AIR_SCORE_COLUMNS},
            **{name: f"{version}_weather.{name}" for name in _WEATHER_SCORE_COLUMNS},
        )
        return when(isnotnull(f"{version}_air"), hourly_score).alias(f"{version}_score")

    # Use a generator so each score is computed once; a projection would be inlined into every band comparison.
    scores = updated_hours.select(
        *HOUR_KEY, inline(array(struct(compute_score("old"), compute_score("new"))))
    )
    labelled = scores.withColumns(
        {
            f"{version}_label": risk_label(col(f"{version}_score"))
            for version in ("old", "new")
        }
    )
    change_type = "CASE WHEN old_score IS NULL THEN 'added' WHEN new_score > old_score THEN 'raised' ELSE 'lowered' END"
    changes = labelled.filter("new_label IS DISTINCT FROM old_label")
    known_city_changes = skew_safe_join(
        changes,
        cities.select("city_id"),
        "city_id",
        ["observation_time"],
        "left_semi",
        air_updates,
    )
    return known_city_changes.selectExpr(
        *HOUR_KEY, f"{change_type} AS change", *_COMPARISON_COLUMNS
    )


def rescore_with_heat_threshold(risk: DataFrame, heat_threshold: int = 35) -> DataFrame:
    """Return the city-hours whose score changes if the heat bonus starts at ``heat_threshold`` degrees Celsius."""
    lower, upper = sorted((heat_threshold, HEAT_FROM))
    rescored = risk.filter(col("apparent_temperature").between(lower, upper)).select(
        *HOUR_KEY,
        "apparent_temperature",
        col("environmental_risk_score").alias("old_score"),
        col("risk_label").alias("old_label"),
        risk_score(heat_from=heat_threshold).alias("new_score"),
    )
    return rescored.filter("new_score != old_score").withColumn(
        "new_label", risk_label(col("new_score"))
    )
