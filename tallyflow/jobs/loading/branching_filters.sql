SELECT branch, yr, count(*) AS row_count
FROM (
    SELECT CASE WHEN sexo IS NULL THEN 'unlabelled' WHEN sexo = 'Ambos sexos' THEN 'totals' ELSE 'by_sex' END AS branch, yr
    FROM age_population
    UNION ALL
    SELECT 'small_cells', yr
    FROM age_population
    WHERE sexo <> 'Ambos sexos' AND edad <> 'Todas las edades' AND {{ number }} BETWEEN 1 AND 4
)
GROUP BY ALL
