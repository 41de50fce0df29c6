WITH labelled AS (
    SELECT *, {{ number }} AS population
    FROM muni_population
    WHERE yr IN (2024, 2025) AND sexo IN ('Ambos sexos', 'Hombres', 'Mujeres')
),
passing AS (
    SELECT yr, provincia, municipio FROM labelled GROUP BY ALL
    HAVING count(*) = 3 AND count(DISTINCT sexo) = 3 AND count(population) = 3
       AND sum(population) FILTER (sexo = 'Ambos sexos') = sum(population) FILTER (sexo <> 'Ambos sexos')
)
SELECT provincia, municipio, sexo, arg_max(population, yr) AS population, max(yr) AS source_yr
FROM labelled JOIN passing USING (yr, provincia, municipio)
WHERE sexo <> 'Ambos sexos'
GROUP BY ALL
