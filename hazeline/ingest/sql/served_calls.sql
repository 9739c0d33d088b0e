-- Each call for a city that its feed serves, with its answer if it has one.
WITH bodies AS (SELECT DISTINCT response_id, response_json FROM feed_responses WHERE source <> 'alerts'),
contents AS (
    SELECT response_id, count(*) AS n, bool_or(observation_time IS NULL) AS refused
    FROM (${listed_hours}) GROUP BY ALL
    UNION ALL
    SELECT response_id, count(*), bool_or(has_unreadable_time) FROM (${flatten_alerts}) GROUP BY ALL
),
answered AS (
    SELECT DISTINCT * FROM feed_responses
    WHERE response_id IN (SELECT response_id FROM (${fetch_outcomes}) WHERE succeeded)
),
calls AS (
    SELECT DISTINCT run_id, source, city_id, city_name
    FROM feed_responses JOIN cities USING (city_id)
    WHERE is_active AND (source IN ('weather', 'air_quality') OR source = 'alerts' AND country = 'United States')
)
SELECT *, coalesce(n, 0) AS row_count, response_id IS NULL OR coalesce(refused, false) AS is_bad
FROM calls LEFT JOIN answered USING (run_id, source, city_id) LEFT JOIN contents USING (response_id)
