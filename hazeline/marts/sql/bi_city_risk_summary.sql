SELECT
    city_id, city_name, state_region, country, latitude, longitude, timezone,
    observation_time AS latest_observation_time, us_aqi, aqi_category, pm2_5, pm10, ozone,
    apparent_temperature_c, apparent_temperature_f, wind_speed_10m, uv_index,
    environmental_risk_score, risk_label, latest_ingested_at
FROM (${latest_city_risk})
