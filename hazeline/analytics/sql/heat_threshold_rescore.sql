-- Lowering the threshold by 60 degrees scores like raising every temperature by as much.
WITH stored AS (${city_hourly_risk}),
warmed AS (
    WITH weather_hourly AS (
        SELECT * REPLACE (apparent_temperature + 60 AS apparent_temperature) FROM main.weather_hourly
    )
    SELECT * FROM (${city_hourly_risk})
)
SELECT
    city_id, observation_time, stored.apparent_temperature,
    stored.environmental_risk_score AS old_score, stored.risk_label AS old_label,
    warmed.environmental_risk_score AS new_score, warmed.risk_label AS new_label
FROM stored JOIN warmed USING (city_id, observation_time)
WHERE new_score <> old_score
