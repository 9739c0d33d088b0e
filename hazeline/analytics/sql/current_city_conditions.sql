WITH clocks AS (
    SELECT city_id, (${stored_clock}) AT TIME ZONE 'UTC' AT TIME ZONE zones.name AS local_time
    FROM cities LEFT JOIN pg_timezone_names() AS zones ON zones.name = cities.timezone
),
readings AS (
    SELECT DISTINCT ON (city_id) city_id, observation_time, us_aqi, aqi_category, environmental_risk_score, risk_label
    FROM (${city_hourly_risk}) JOIN clocks USING (city_id)
    WHERE us_aqi IS NOT NULL AND observation_time <= local_time
    ORDER BY observation_time DESC
)
SELECT
    city_id, city_name, local_time, observation_time,
    date_sub('minute', observation_time, local_time) AS age_minutes,
    us_aqi, aqi_category, environmental_risk_score, risk_label, active_alert_count, highest_alert_severity
FROM (${city_weather_alerts}) JOIN clocks USING (city_id) LEFT JOIN readings USING (city_id)
