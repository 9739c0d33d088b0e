WITH histories AS (${reading_histories})
SELECT * EXCLUDE (n) RENAME (mean AS rolling_avg_aqi_24h, deviation AS rolling_std_aqi_24h)
FROM (${z_scores})
