WITH spans AS (
    SELECT * FROM weather_alerts
    WHERE coalesce(status, 'Actual') = 'Actual' AND city_id IS NOT NULL AND effective_at < expires_at
),
openings AS (
    SELECT DISTINCT city_id, effective_at AS period_start
    FROM spans
    WHERE NOT EXISTS (
        FROM spans AS other
        WHERE other.city_id = spans.city_id
            AND other.effective_at < spans.effective_at AND spans.effective_at <= other.expires_at
    )
)
SELECT
    spans.city_id, period_start,
    max(expires_at) AS period_end,
    count(*) AS alert_count,
    coalesce(arg_max(severity, list_position(${severities}, severity)), 'None') AS highest_alert_severity
FROM spans ASOF JOIN openings ON openings.city_id = spans.city_id AND effective_at >= period_start
GROUP BY spans.city_id, period_start
