WITH summed AS (
    SELECT yr, provincia, municipio, sexo, count(*) AS sections,
           CASE WHEN count(population) = count(*) THEN TRY_CAST(sum(population) AS BIGINT) END AS section_sum
    FROM {{ age_figures }} WHERE edad = 'Todas las edades' GROUP BY 1, 2, 3, 4
)
SELECT yr, provincia, municipio, sexo, population AS published, section_sum, coalesce(sections, 0) AS sections
FROM {{ muni_figures }} FULL JOIN summed USING (yr, provincia, municipio, sexo)
WHERE yr IN (SELECT yr FROM age_population) AND sexo IN ('Ambos sexos', 'Hombres', 'Mujeres')
  AND provincia IS NOT NULL AND municipio IS NOT NULL
  AND (population IS NULL OR section_sum IS NULL OR population <> section_sum)
