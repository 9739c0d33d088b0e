WITH bodies AS (SELECT request_id, city_id, response_json FROM api_requests WHERE source = 'air_quality')
SELECT request_id, position, * EXCLUDE (request_id, position) FROM (${air_quality_rows})
