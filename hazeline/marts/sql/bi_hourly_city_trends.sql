SELECT
    city_id, city_name, state_region, country, observation_time,
    observation_time::DATE AS observation_date, hour(observation_time)::INT AS observation_hour,
    us_aqi, aqi_category, pm2_5, pm10, ozone, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide,
    apparent_temperature_c, apparent_temperature_f, relative_humidity_2m, precipitation,
    wind_speed_10m, wind_gusts_10m, uv_index, environmental_risk_score, risk_label
FROM (${city_hourly_risk})
