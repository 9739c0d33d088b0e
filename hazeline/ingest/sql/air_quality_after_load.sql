-- The stored table after loading a relation called answers.
WITH bodies AS (SELECT run_id, run_at, source, city_id, response_json FROM answers WHERE source = 'air_quality'),
winners AS (
    SELECT DISTINCT ON (city_id, observation_time) * EXCLUDE (run_id, run_at, position), run_at AS ingested_at
    FROM (${air_quality_rows})
    ORDER BY run_at DESC, run_id DESC, position DESC
)
SELECT * FROM main.air_quality_hourly ANTI JOIN winners USING (city_id, observation_time)
UNION ALL BY NAME
SELECT * FROM winners
