SELECT * FROM (${aqi_anomalies}) WHERE aqi_z_score IS NOT NULL
