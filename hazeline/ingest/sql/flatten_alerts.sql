WITH bodies AS (
    SELECT DISTINCT response_id, city_id, response_json, try(response_json -> 'features') AS features
    FROM feed_responses
    WHERE source = 'alerts' AND status_code < 400
),
listed AS (SELECT *, unnest(range(json_array_length(features)::INT))::INT AS position FROM bodies),
alerts AS (SELECT *, (features -> position -> 'properties') AS p FROM listed)
SELECT
    response_id, position, p ->> 'id' AS alert_id, city_id,
    p ->> 'event' AS event, p ->> 'headline' AS headline, p ->> 'severity' AS severity,
    p ->> 'urgency' AS urgency, p ->> 'certainty' AS certainty, p ->> 'status' AS status,
    try_strptime(regexp_extract(p ->> 'effective', ${iso_time_pattern}, 1), ${iso_time_formats}) AS effective_at,
    try_strptime(regexp_extract(p ->> 'expires', ${iso_time_pattern}, 1), ${iso_time_formats}) AS expires_at,
    p ->> 'areaDesc' AS area_desc, p ->> 'instruction' AS instruction, response_json,
    coalesce(p ->> 'effective', '') <> '' AND effective_at IS NULL
        OR coalesce(p ->> 'expires', '') <> '' AND expires_at IS NULL AS has_unreadable_time
FROM alerts
WHERE (p ->> 'id') <> ''
