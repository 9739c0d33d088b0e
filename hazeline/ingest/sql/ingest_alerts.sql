WITH answers AS (SELECT * FROM (${served_calls}) WHERE NOT is_bad)
SELECT * FROM (${alerts_after_load})
