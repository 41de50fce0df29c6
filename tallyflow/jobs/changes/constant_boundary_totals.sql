WITH carried AS (
    SELECT f.yr, f.provincia, coalesce(n.final_name, f.municipio) AS current_name, f.population
    FROM {{ muni_figures }} f
    LEFT JOIN {{ followed_notices }} n ON n.provincia = f.provincia AND n.old_name = f.municipio AND n.yr > f.yr
    WHERE sexo = 'Ambos sexos' AND population IS NOT NULL AND f.provincia IS NOT NULL AND f.municipio IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.yr, f.provincia, f.municipio ORDER BY n.position) = 1
)
SELECT yr, provincia, current_name, TRY_CAST(sum(population) AS BIGINT) AS population, count(*) AS source_count
FROM carried
GROUP BY 1, 2, 3
