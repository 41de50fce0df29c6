WITH entries AS (
    SELECT muni_id, count(*) AS editions, max(area_km2) AS largest_area_km2,
           list({edition: edition, name: municipio, area: area_km2} ORDER BY edition DESC) AS newest
    FROM muni_register
    WHERE edition <= 2025
    GROUP BY ALL
)
SELECT muni_id, newest[1].edition AS edition, editions, newest[1].name AS municipio,
       CASE WHEN newest[2].name IS DISTINCT FROM newest[1].name THEN newest[2].name END AS former_name,
       newest[1].area - newest[2].area AS area_change_km2, largest_area_km2
FROM entries
