SELECT *, population / nullif(province_population, 0) AS share
FROM (
    SELECT provincia, municipio, population,
           TRY_CAST(sum(population) OVER (PARTITION BY provincia) AS BIGINT) AS province_population
    FROM (SELECT *, {{ number }} AS population FROM muni_population WHERE yr = 2025 AND sexo = 'Ambos sexos')
    WHERE population IS NOT NULL
)
