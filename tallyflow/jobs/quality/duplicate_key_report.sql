SELECT *, CASE WHEN provincia IS NULL OR municipio IS NULL OR sexo IS NULL THEN 'null_key'
               WHEN distinct_totals > 1 THEN 'conflicting' WHEN row_count > 1 THEN 'repeated' END AS problem
FROM (
    SELECT yr, provincia, municipio, sexo, count(*) AS row_count, count(DISTINCT [total]) AS distinct_totals
    FROM muni_population GROUP BY ALL
)
WHERE problem IS NOT NULL
