WITH answers AS (SELECT * FROM (${served_calls}) QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY run_id, source))
SELECT * FROM (${air_quality_after_load})
