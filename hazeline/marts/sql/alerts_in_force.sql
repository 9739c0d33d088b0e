-- The active alerts at the time in a relation called clock.
SELECT * EXCLUDE (response_json, source), coalesce(list_position(${severities}, severity), 0) AS severity_rank
FROM weather_alerts
WHERE coalesce(status, 'Actual') = 'Actual' AND coalesce(expires_at, 'infinity') > (FROM clock)
