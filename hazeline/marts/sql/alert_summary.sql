-- The alert mart at the time in a relation called clock.
WITH newest AS (
    SELECT DISTINCT ON (city_id)
        *, count(*) OVER city AS alerts, max(severity_rank) OVER city AS top_rank
    FROM (${alerts_in_force})
    WINDOW city AS (PARTITION BY city_id)
    ORDER BY city_id, effective_at DESC NULLS LAST, ingested_at DESC NULLS FIRST, alert_id
)
SELECT
    city_id, city_name, state_region, country,
    coalesce(alerts, 0) AS active_alert_count,
    coalesce(list_extract(${severities}, top_rank), 'None') AS highest_alert_severity,
    COLUMNS('^(event|headline|severity|urgency|certainty|expires_at)$') AS "latest_alert_\1",
    alerts IS NOT NULL AS has_active_alert,
    (FROM clock) AS modeled_at
FROM cities LEFT JOIN newest USING (city_id)
