WITH listed AS (
    SELECT DISTINCT ON (city_name, state_region, country) *
    FROM incoming_cities
    WHERE COLUMNS(* EXCLUDE (state_region)) IS NOT NULL
    ORDER BY entry_id
)
SELECT * FROM cities
UNION ALL
SELECT
    (SELECT coalesce(max(city_id), 0) FROM cities) + row_number() OVER (ORDER BY entry_id),
    * EXCLUDE (entry_id),
    true,
    (${stored_clock})
FROM listed
WHERE NOT EXISTS (
    FROM cities AS stored
    WHERE stored.city_name = listed.city_name
        AND stored.state_region IS NOT DISTINCT FROM listed.state_region
        AND stored.country = listed.country
)
