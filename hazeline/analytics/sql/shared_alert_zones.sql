WITH RECURSIVE sightings AS (
    SELECT DISTINCT alert_id, city_id FROM alert_updates SEMI JOIN cities USING (city_id) WHERE alert_id <> ''
),
reach(city_id, reached) AS (
    SELECT city_id, city_id FROM sightings
    UNION
    SELECT reach.city_id, far.city_id
    FROM reach JOIN sightings AS near ON near.city_id = reach.reached JOIN sightings AS far USING (alert_id)
)
SELECT
    reach.city_id,
    min(reached) AS zone_id,
    count(DISTINCT reached) AS zone_cities,
    count(DISTINCT alert_id) AS zone_alerts
FROM reach JOIN sightings ON sightings.city_id = reach.reached
GROUP BY ALL
