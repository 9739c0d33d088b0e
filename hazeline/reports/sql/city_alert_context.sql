SELECT DISTINCT ON (city_name)
    city_name, city_id, active_alert_count, highest_alert_severity,
    CASE WHEN has_active_alert THEN format(
        '{}: {} (expires {})',
        coalesce(latest_alert_event, 'None'),
        coalesce(latest_alert_headline, 'None'),
        coalesce(strftime(latest_alert_expires_at ${as_display_time}), 'Not provided')
    ) END AS alert_message
FROM (${alert_ranking})
ORDER BY position
