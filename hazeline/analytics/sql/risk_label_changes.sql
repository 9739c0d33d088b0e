WITH stored AS (${city_hourly_risk}),
merged AS (
    WITH weather_hourly AS (${upsert_weather}), air_quality_hourly AS (${upsert_air_quality})
    SELECT * FROM (${city_hourly_risk})
)
SELECT
    city_id, observation_time,
    CASE sign(merged.environmental_risk_score - stored.environmental_risk_score)
        WHEN 1 THEN 'raised' WHEN -1 THEN 'lowered' ELSE 'added'
    END AS change,
    stored.environmental_risk_score AS old_score, stored.risk_label AS old_label,
    merged.environmental_risk_score AS new_score, merged.risk_label AS new_label
FROM merged LEFT JOIN stored USING (city_id, observation_time)
WHERE merged.risk_label IS DISTINCT FROM stored.risk_label
