-- Every scored reading with the list of up to 24 readings before it, oldest first.
SELECT
    city_id, city_name, state_region, country, observation_time,
    us_aqi, pm2_5, pm10, ozone, environmental_risk_score, risk_label,
    (list(us_aqi) OVER (PARTITION BY city_id ORDER BY observation_time ROWS 24 PRECEDING))[:-2] AS history
FROM (${city_hourly_risk})
WHERE us_aqi IS NOT NULL
