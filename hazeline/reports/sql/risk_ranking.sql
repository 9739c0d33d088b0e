SELECT
    row_number() OVER (ORDER BY shown.environmental_risk_score DESC, shown.city_name, city_id) AS position,
    shown.*,
    strftime(observation_time ${as_display_time}) AS observation_time_mt,
    latest_ingested_at
FROM (${hourly_history}) AS shown JOIN (${latest_city_risk}) USING (city_id, observation_time)
