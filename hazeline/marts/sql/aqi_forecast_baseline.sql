WITH baselines AS (
    SELECT
        * EXCLUDE (history),
        list_avg(history[-6:]) AS rolling_avg_aqi_6h,
        list_avg(history[-12:]) AS rolling_avg_aqi_12h,
        history[-1] AS previous_aqi,
        rolling_avg_aqi_6h AS forecast_aqi_baseline,
        abs(us_aqi - forecast_aqi_baseline) AS forecast_absolute_error
    FROM (${reading_histories})
)
SELECT baselines.*, category AS forecast_aqi_category
FROM baselines
LEFT JOIN (${aqi_bands}) ON forecast_aqi_baseline > above AND forecast_aqi_baseline <= up_to
