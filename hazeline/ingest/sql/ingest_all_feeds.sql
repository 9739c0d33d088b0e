WITH steps AS (
    SELECT DISTINCT run_id, unnest(['weather', 'air_quality', 'alerts']) AS source, unnest([1, 2, 3]) AS step
    FROM feed_responses
),
tallies AS (
    SELECT
        run_id, source, step, count(city_id) AS made, count(*) FILTER (is_bad) AS bad,
        coalesce(sum(row_count) FILTER (NOT is_bad), 0)::BIGINT AS given, step < 3 AND bad > 0 AS fails
    FROM steps LEFT JOIN (${served_calls}) USING (run_id, source)
    GROUP BY run_id, source, step
),
decided AS (
    SELECT *, CASE
        WHEN step > min(step) FILTER (fails) OVER (PARTITION BY run_id) THEN 'skipped'
        WHEN fails THEN 'failed'
        ELSE 'loaded'
    END AS outcome
    FROM tallies
)
SELECT
    run_id, source, outcome,
    if(outcome = 'skipped', 0, made) AS calls,
    if(outcome = 'skipped', 0, bad) AS bad_calls,
    if(outcome = 'loaded', given, 0) AS rows_processed,
    if(outcome = 'loaded' AND step < 3, made, 0) AS requests_logged
FROM decided
