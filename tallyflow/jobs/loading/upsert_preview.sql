WITH by_sex AS (SELECT * FROM muni_population WHERE sexo <> 'Ambos sexos'),
incoming AS (
    SELECT provincia, municipio, sexo, count(*) AS incoming_rows, max(total) AS total
    FROM by_sex WHERE yr = 2024 GROUP BY ALL
)
SELECT i.provincia, i.municipio, i.sexo, incoming_rows, count(s.yr) AS stored_rows,
       CASE WHEN count(s.yr) = 0 THEN 'insert'
            WHEN incoming_rows > 1 THEN 'conflict'
            WHEN bool_and(s.total IS NOT DISTINCT FROM i.total) THEN 'unchanged'
            ELSE 'update' END AS action
FROM incoming i LEFT JOIN (FROM by_sex WHERE yr = 2023) s USING (provincia, municipio, sexo)
GROUP BY 1, 2, 3, 4
