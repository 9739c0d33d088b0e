WITH weather AS (
    SELECT DISTINCT ON (hours.city_id, observation_time) hours.* EXCLUDE (position)
    FROM (${flatten_weather}) AS hours JOIN api_requests USING (request_id)
    ORDER BY requested_at DESC NULLS LAST, request_id DESC, position DESC
),
air AS (
    SELECT DISTINCT ON (hours.city_id, observation_time) hours.* EXCLUDE (position)
    FROM (${flatten_air_quality}) AS hours JOIN api_requests USING (request_id)
    ORDER BY requested_at DESC NULLS LAST, request_id DESC, position DESC
)
SELECT * EXCLUDE (request_id), weather.request_id AS weather_request_id, air.request_id AS air_quality_request_id
FROM weather FULL JOIN air USING (city_id, observation_time)
WHERE city_id IS NOT NULL AND observation_time IS NOT NULL
