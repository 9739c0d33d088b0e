WITH histories AS (
    SELECT
        city_id, observation_time, us_aqi,
        (list(us_aqi) OVER (PARTITION BY city_id ORDER BY observation_time RANGE INTERVAL 24 HOURS PRECEDING))[:-2]
            AS history
    FROM air_quality_hourly
    WHERE us_aqi IS NOT NULL
)
SELECT * RENAME (n AS history_count, mean AS rolling_avg_aqi, deviation AS rolling_std_aqi) FROM (${z_scores})
