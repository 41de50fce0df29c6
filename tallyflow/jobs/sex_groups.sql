SELECT *, CASE WHEN ambos_sexos IS NULL OR hombres IS NULL OR mujeres IS NULL THEN 'incomplete'
               WHEN ambos_sexos <> hombres::HUGEINT + mujeres THEN 'unbalanced' END AS reason
FROM (
    SELECT yr, provincia, municipio,
           max(population) FILTER (sexo = 'Ambos sexos') AS ambos_sexos,
           max(population) FILTER (sexo = 'Hombres') AS hombres,
           max(population) FILTER (sexo = 'Mujeres') AS mujeres
    FROM {{ muni_figures }}
    GROUP BY ALL
)
