SELECT * EXCLUDE (is_active, created_at) REPLACE (latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude)
FROM cities
WHERE is_active
