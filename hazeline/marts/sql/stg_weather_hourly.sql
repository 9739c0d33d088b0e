SELECT * FROM weather_hourly WHERE observation_time IS NOT NULL
