SELECT coalesce(sum(active_alert_count), 0)::BIGINT AS active_alerts, count(*) AS cities_with_alerts
FROM (${alerted_cities})
