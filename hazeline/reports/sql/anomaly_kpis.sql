SELECT count(*) AS scored_rows, count(*) FILTER (is_aqi_anomaly) AS anomaly_rows FROM (${scored_anomalies})
