SELECT * FROM air_quality_hourly WHERE observation_time IS NOT NULL
