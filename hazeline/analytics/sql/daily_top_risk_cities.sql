SELECT
    observation_date,
    (row_number() OVER (
        PARTITION BY observation_date ORDER BY max_risk_score DESC, max_aqi DESC NULLS LAST, city_name, city_id
    ))::INT AS position,
    city_id, city_name, country, max_risk_score, max_aqi
FROM (${daily_city_trends}) JOIN cities USING (city_id)
QUALIFY position <= 10
