SELECT *, count(*) OVER () AS findings
FROM (
    SELECT provincia, municipio, seccion, edad,
           max(population) FILTER (sexo = 'Ambos sexos') AS ambos_sexos,
           max(population) FILTER (sexo = 'Hombres') AS hombres,
           max(population) FILTER (sexo = 'Mujeres') AS mujeres
    FROM {{ age_figures }} WHERE yr = 2025 GROUP BY ALL
)
WHERE NOT coalesce(ambos_sexos = hombres::HUGEINT + mujeres, false)
ORDER BY provincia NULLS LAST, municipio NULLS LAST, seccion NULLS LAST, edad NULLS LAST
LIMIT 10
