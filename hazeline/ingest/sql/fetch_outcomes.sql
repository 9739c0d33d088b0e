WITH attempts AS (
    SELECT
        *,
        coalesce(status_code < 400 AND try(json_type(response_json)) = 'OBJECT', false) AS succeeded,
        dense_rank() OVER (ORDER BY attempt, response_id) AS turn
    FROM feed_responses
    WHERE attempt <= if(source = 'alerts', 1, 3)
)
SELECT DISTINCT ON (run_id, source, city_id)
    run_id, source, city_id, succeeded, response_id, attempt, status_code,
    CASE attempt WHEN 2 THEN 10 WHEN 3 THEN 30 ELSE 0 END AS waited_seconds
FROM attempts
ORDER BY succeeded DESC, if(succeeded, turn, -turn)
