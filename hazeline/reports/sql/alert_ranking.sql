SELECT
    row_number() OVER (
        ORDER BY active_alert_count DESC, list_position(${severities}, highest_alert_severity) DESC NULLS LAST,
            city_name, city_id
    ) AS position,
    * EXCLUDE (latest_alert_severity, modeled_at)
FROM (${city_weather_alerts})
