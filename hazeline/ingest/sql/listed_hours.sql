-- One row per element of hourly.time in a relation called bodies.
WITH parsed AS (
    SELECT * EXCLUDE (response_json), try(response_json -> 'hourly') AS hourly FROM bodies
),
listed AS (
    SELECT *, unnest(range(json_array_length(hourly, 'time')::INT))::INT AS position FROM parsed
)
SELECT
    *,
    try_strptime(regexp_extract(hourly -> 'time' ->> position, ${iso_time_pattern}, 1), ${iso_time_formats})
        AS observation_time
FROM listed
