SELECT
    city_id, city_name, state_region, country, observation_time, us_aqi, pm2_5, pm10, ozone,
    apparent_temperature_c, apparent_temperature_f, wind_speed_10m, uv_index,
    environmental_risk_score, risk_label, aqi_category
FROM (${city_hourly_risk})
