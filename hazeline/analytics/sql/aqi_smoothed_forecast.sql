-- The fold carries a list of two numbers: the level and the summed error.
WITH weighted AS (SELECT *, unnest([20, 50, 80]) AS weight_percent FROM (${aqi_series})),
folded AS (
    SELECT *, list_reduce(
        [[aqi, 0] FOR aqi IN series],
        lambda s, x: [s[1] + weight_percent / 100 * (x[1] - s[1]), s[2] + abs(x[1] - s[1])]
    ) AS final
    FROM weighted
)
SELECT
    city_id, weight_percent,
    len(series) - 1 AS forecast_count,
    final[2] / nullif(forecast_count, 0) AS mae,
    final[1] AS next_forecast
FROM folded
