SELECT
    city_id, city_name, environmental_risk_score, risk_label, label_order,
    row_number() OVER (ORDER BY environmental_risk_score DESC, city_name, city_id) AS highest_first,
    row_number() OVER (ORDER BY environmental_risk_score, city_name, city_id) AS lowest_first,
    us_aqi, aqi_category, pm2_5, ozone
FROM (${latest_city_risk}) JOIN (${risk_bands}) USING (risk_label)
