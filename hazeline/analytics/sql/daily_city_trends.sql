WITH days AS (
    SELECT
        city_id, observation_time::DATE AS observation_date,
        count(*) AS hour_count,
        count(us_aqi) AS aqi_hours,
        avg(us_aqi) AS avg_aqi,
        max(us_aqi) AS max_aqi,
        first(observation_time ORDER BY us_aqi DESC, observation_time) FILTER (us_aqi IS NOT NULL) AS peak_time,
        avg(pm2_5) AS avg_pm2_5,
        sum(precipitation)::DECIMAL(28, 4) AS total_precipitation,
        max(environmental_risk_score) AS max_risk_score
    FROM (${city_hourly_risk})
    GROUP BY ALL
)
SELECT today.*, (today.max_aqi - yesterday.max_aqi)::DECIMAL(28, 4) AS max_aqi_change
FROM days AS today
LEFT JOIN days AS yesterday
    ON yesterday.city_id = today.city_id AND yesterday.observation_date = today.observation_date - 1
