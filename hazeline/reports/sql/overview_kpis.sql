SELECT
    count(DISTINCT city_name) AS cities_tracked,
    trunc(max(us_aqi))::BIGINT AS highest_aqi,
    round_even(max(environmental_risk_score), 1)::DOUBLE AS highest_risk_score,
    strftime(max(latest_ingested_at) ${as_display_time}) AS latest_refresh
FROM (${latest_city_risk})
