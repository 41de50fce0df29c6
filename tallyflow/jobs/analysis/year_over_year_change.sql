WITH figures AS (
    SELECT * FROM {{ muni_figures }}
    WHERE population IS NOT NULL AND provincia IS NOT NULL AND municipio IS NOT NULL AND sexo IS NOT NULL
)
SELECT f.*, p.population AS previous, TRY_CAST(f.population::HUGEINT - p.population AS BIGINT) AS delta,
       delta / nullif(p.population, 0) AS growth,
       avg(f.population) OVER (PARTITION BY f.provincia, f.municipio, f.sexo ORDER BY f.yr RANGE 2 PRECEDING) AS moving_avg
FROM figures f
LEFT JOIN figures p ON p.provincia = f.provincia AND p.municipio = f.municipio AND p.sexo = f.sexo AND p.yr = f.yr - 1
