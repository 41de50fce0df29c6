SELECT provincia, municipio, sexo, last(population ORDER BY yr) AS population,
       min(yr) AS first_yr, max(yr) AS last_yr, count(*) AS loads
FROM {{ muni_figures }}
WHERE yr <= 2023 AND provincia IS NOT NULL AND municipio IS NOT NULL AND sexo <> 'Ambos sexos'
GROUP BY ALL
