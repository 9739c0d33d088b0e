SELECT
    city_id, city_name, state_region, active_alert_count, highest_alert_severity,
    latest_alert_event, latest_alert_headline,
    strftime(latest_alert_expires_at ${as_display_time}) AS latest_alert_expires_mt
FROM (${city_weather_alerts})
WHERE has_active_alert
