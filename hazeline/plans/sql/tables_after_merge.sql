-- Part of a WITH clause that hides the stored tables behind their state after the deliveries.
weather_hourly AS (${upsert_weather}),
air_quality_hourly AS (${upsert_air_quality}),
weather_alerts AS (${upsert_alerts})
