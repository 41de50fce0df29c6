SELECT *, population / nullif(municipality_population, 0) AS share
FROM (
    SELECT provincia, municipio, seccion, population,
           TRY_CAST(sum(population) OVER (PARTITION BY provincia, municipio ORDER BY seccion) AS BIGINT) AS running_population,
           TRY_CAST(sum(population) OVER (PARTITION BY provincia, municipio) AS BIGINT) AS municipality_population
    FROM {{ age_figures }}
    WHERE yr = 2025 AND sexo = 'Ambos sexos' AND edad = 'Todas las edades' AND population IS NOT NULL
      AND provincia IS NOT NULL AND municipio IS NOT NULL AND seccion IS NOT NULL
)
