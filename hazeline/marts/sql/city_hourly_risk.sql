WITH hours AS (
    SELECT
        place.* EXCLUDE (is_active, created_at),
        air.* EXCLUDE (city_id, source, ingested_at),
        sky.* EXCLUDE (city_id, observation_time, source, ingested_at),
        list_max([air.ingested_at, sky.ingested_at]) AS latest_ingested_at,
        list_sum([
            0,
            0.7 * us_aqi,
            0.2 * pm2_5,
            10 * (apparent_temperature >= 95)::INT,
            5 * (wind_speed_10m <= 3 AND us_aqi >= 100)::INT,
            5 * (uv_index >= 8)::INT
        ]).greatest(0).least(100)::DECIMAL(12, 6) AS score
    FROM air_quality_hourly AS air
    JOIN cities AS place USING (city_id)
    LEFT JOIN weather_hourly AS sky USING (city_id, observation_time)
)
SELECT
    hours.* EXCLUDE (score),
    aqi.category AS aqi_category,
    score AS environmental_risk_score,
    apparent_temperature AS apparent_temperature_c,
    round(apparent_temperature * 1.8 + 32, 1)::DECIMAL(12, 1) AS apparent_temperature_f,
    risk.risk_label
FROM hours
LEFT JOIN (${aqi_bands}) AS aqi ON us_aqi > aqi.above AND us_aqi <= aqi.up_to
JOIN (${risk_bands}) AS risk ON score > risk.above AND score <= risk.up_to
