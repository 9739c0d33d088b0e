SELECT
    source, city_id, city_name,
    count(*) AS answers_loaded,
    sum(row_count)::BIGINT AS rows_processed,
    (sum(rows_processed) OVER (PARTITION BY source))::BIGINT AS feed_rows_processed
FROM (${loaded_answers})
GROUP BY source, city_id, city_name
