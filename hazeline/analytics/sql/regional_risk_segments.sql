SELECT
    CASE grouping(country, state_region) WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'all' END AS level,
    country, state_region,
    count(DISTINCT city_id) AS city_count,
    count(*) FILTER (risk_label = 'Low') AS low_hours,
    count(*) FILTER (risk_label = 'Moderate') AS moderate_hours,
    count(*) FILTER (risk_label = 'High') AS high_hours,
    count(*) FILTER (risk_label = 'Severe') AS severe_hours,
    avg(environmental_risk_score) AS avg_risk_score
FROM (${city_hourly_risk})
GROUP BY ROLLUP (country, state_region)
