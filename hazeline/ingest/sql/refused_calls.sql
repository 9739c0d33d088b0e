WITH refused AS (
    SELECT run_id, source, city_id, response_id AS answer_id
    FROM (${served_calls}) JOIN (${ingest_all_feeds}) USING (run_id, source)
    WHERE is_bad AND outcome <> 'skipped'
)
SELECT DISTINCT ON (run_id, source, city_id)
    run_id, source, city_id, response_id, attempt, status_code,
    CASE
        WHEN answer_id IS NOT NULL THEN 'unreadable time'
        WHEN attempt > if(source = 'alerts', 1, 3) THEN 'beyond the retry limit'
        WHEN status_code IS NULL THEN 'no answer'
        WHEN status_code >= 400 THEN 'error status'
        ELSE 'malformed body'
    END AS problem
FROM refused JOIN feed_responses USING (run_id, source, city_id)
WHERE response_id = coalesce(answer_id, response_id)
ORDER BY attempt DESC, response_id DESC
