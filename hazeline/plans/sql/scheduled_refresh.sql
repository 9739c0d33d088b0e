WITH clock AS (${delivered_clock}), ${tables_after_load}
SELECT * EXCLUDE (severe_hours) FROM (${city_status})
