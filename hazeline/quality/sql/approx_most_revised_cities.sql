SELECT city_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM air_quality_updates
WHERE city_id IS NOT NULL
GROUP BY city_id
QUALIFY approx_rows >= 0.002 * total_rows
