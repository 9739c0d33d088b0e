WITH clock AS (${delivered_clock}), ${tables_after_merge}
SELECT * EXCLUDE (city_name, latest_ingested_at) FROM (${city_status})
