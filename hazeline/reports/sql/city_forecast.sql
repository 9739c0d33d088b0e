SELECT
    row_number() OVER (ORDER BY observation_time DESC, city_id) AS position,
    city_id, city_name, state_region, country, observation_time,
    strftime(observation_time ${as_display_time}) AS observation_time_mt,
    us_aqi, COLUMNS('^forecast_'), environmental_risk_score, risk_label
FROM (${forecast_history})
WHERE city_name = 'Port Velmora'
