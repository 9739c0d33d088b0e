-- Each AQI category with the limits it lies above and reaches up to.
SELECT * FROM (VALUES
    ('Good', -1e9, 50),
    ('Moderate', 50, 100),
    ('Unhealthy for Sensitive Groups', 100, 150),
    ('Unhealthy', 150, 200),
    ('Very Unhealthy', 200, 300),
    ('Hazardous', 300, 1e9)
) AS bands(category, above, up_to)
