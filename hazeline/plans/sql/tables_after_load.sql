-- Part of a WITH clause that hides the stored tables behind their state after a load.
answers AS (${loaded_answers}),
weather_hourly AS (${weather_after_load}),
air_quality_hourly AS (${air_quality_after_load}),
weather_alerts AS (${alerts_after_load})
