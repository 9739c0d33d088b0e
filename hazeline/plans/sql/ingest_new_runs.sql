WITH earlier AS (
    FROM main.feed_responses
    WHERE 2 * response_id::HUGEINT <= (SELECT min(response_id)::HUGEINT + max(response_id) FROM main.feed_responses)
),
first_outcomes AS (WITH feed_responses AS (FROM earlier) FROM (${ingest_all_feeds})),
taken AS (
    SELECT 1 AS cycle, source, rows_processed, outcome = 'failed' AS is_new_failure FROM first_outcomes
    UNION ALL
    SELECT 2, source, now.rows_processed, now.outcome = 'failed' AND first_outcomes.outcome IS DISTINCT FROM 'failed'
    FROM (${ingest_all_feeds}) AS now LEFT JOIN first_outcomes USING (run_id, source)
    WHERE run_id IN (SELECT run_id FROM main.feed_responses ANTI JOIN earlier USING (response_id))
),
sizes AS (
    SELECT 1 AS cycle, * FROM (WITH feed_responses AS (FROM earlier) FROM (${feed_sizes_after_load}))
    UNION ALL SELECT unnest([2, 3]), * FROM (${feed_sizes_after_load})
)
SELECT
    cycle, source,
    count(is_new_failure) AS runs_taken,
    coalesce(sum(rows_processed), 0)::BIGINT AS rows_processed,
    count(*) FILTER (is_new_failure) AS new_failures,
    table_rows, log_rows, measure_sum
FROM sizes LEFT JOIN taken USING (cycle, source)
GROUP BY ALL
