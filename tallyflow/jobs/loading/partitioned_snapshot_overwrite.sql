SELECT yr, nullif(provincia, '') AS provincia, count(*) AS row_count, count(DISTINCT [municipio, seccion]) AS sections
FROM age_population
WHERE yr = 2025
GROUP BY 1, 2
