SELECT * FROM (${upsert_air_quality})
