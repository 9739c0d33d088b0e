SELECT *
FROM (${overview_kpis})
POSITIONAL JOIN (${alert_kpis})
POSITIONAL JOIN (${anomaly_kpis})
POSITIONAL JOIN (${forecast_kpis})
