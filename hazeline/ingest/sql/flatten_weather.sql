WITH bodies AS (SELECT request_id, city_id, response_json FROM api_requests WHERE source = 'weather')
SELECT request_id, position, * EXCLUDE (request_id, position) FROM (${weather_rows})
