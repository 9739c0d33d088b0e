WITH weather_alerts AS (${upsert_alerts}),
summaries AS (
    (WITH clock AS (${delivered_clock}) FROM (${alert_summary}))
    UNION ALL (WITH clock AS (SELECT TIMESTAMP '2025-11-03 15:00:00' AS as_of) FROM (${alert_summary}))
    UNION ALL (WITH clock AS (SELECT TIMESTAMP '2025-11-04 12:00:00' AS as_of) FROM (${alert_summary}))
    UNION ALL (WITH clock AS (SELECT TIMESTAMP '2025-12-03 12:00:00' AS as_of) FROM (${alert_summary}))
)
SELECT city_id, modeled_at, COLUMNS('alert') FROM summaries
