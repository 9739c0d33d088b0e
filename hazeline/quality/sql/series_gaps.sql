SELECT
    source, city_id,
    observation_time AS gap_after,
    lead(observation_time) OVER (PARTITION BY source, city_id ORDER BY observation_time) AS gap_before,
    ceil((epoch_us(gap_before) - epoch_us(gap_after)) / 3600e6)::BIGINT - 1 AS missing_hours
FROM (${stored_hours})
QUALIFY missing_hours > 0
