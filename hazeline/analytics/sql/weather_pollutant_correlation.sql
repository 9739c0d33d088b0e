WITH by_pollutant AS (
    FROM (FROM air_quality_hourly JOIN weather_hourly USING (city_id, observation_time))
    UNPIVOT INCLUDE NULLS (x FOR pollutant IN (pm2_5, pm10, ozone))
),
pairs AS (
    SELECT *, x IS NOT NULL AND y IS NOT NULL AS complete
    FROM by_pollutant
    UNPIVOT INCLUDE NULLS (
        y FOR weather_measure IN (apparent_temperature, wind_speed_10m, relative_humidity_2m, precipitation)
    )
)
SELECT
    city_id, pollutant, weather_measure,
    count(*) FILTER (complete) AS pair_count,
    CASE WHEN count(DISTINCT x) FILTER (complete) > 1 AND count(DISTINCT y) FILTER (complete) > 1
        THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY city_id, pollutant, weather_measure
