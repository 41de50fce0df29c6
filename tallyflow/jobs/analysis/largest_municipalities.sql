SELECT yr, provincia, municipio, population, rank() OVER (PARTITION BY yr, provincia ORDER BY population DESC)::INT AS size_rank
FROM {{ muni_figures }}
WHERE sexo = 'Ambos sexos' AND population IS NOT NULL AND provincia IS NOT NULL AND municipio IS NOT NULL
QUALIFY size_rank <= 10
