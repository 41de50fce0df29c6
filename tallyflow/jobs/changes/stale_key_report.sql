WITH stale AS (
    SELECT provincia, municipio, max(yr) AS last_yr FROM muni_population
    WHERE provincia IS NOT NULL AND municipio IS NOT NULL
    GROUP BY ALL HAVING max(yr) < (SELECT max(yr) FROM muni_population)
)
SELECT s.*, kind, new_name
FROM stale s LEFT JOIN name_changes n ON n.provincia = s.provincia AND n.old_name = s.municipio AND n.yr > s.last_yr
QUALIFY row_number() OVER (PARTITION BY s.provincia, s.municipio ORDER BY n.yr, change_id) = 1
