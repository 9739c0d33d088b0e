-- The rows that a load appends to the request log, without their new ids.
SELECT
    run_id, source, city_id, if(source = 'weather', 'forecast', 'air-quality') AS endpoint,
    request_url, status_code, response_json, run_at AS requested_at
FROM (${loaded_answers})
WHERE source <> 'alerts'
