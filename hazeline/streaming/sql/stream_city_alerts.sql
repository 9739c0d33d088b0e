WITH clock AS (${delivered_clock}), weather_alerts AS (${upsert_alerts})
SELECT * FROM (${alert_summary})
