WITH repairs AS (
    SELECT yr, provincia, municipio,
           CASE WHEN ambos_sexos IS NULL THEN 'Ambos sexos' WHEN hombres IS NULL THEN 'Hombres' ELSE 'Mujeres' END AS sexo,
           TRY_CAST(coalesce(hombres::HUGEINT + mujeres, ambos_sexos::HUGEINT - coalesce(hombres, mujeres)) AS BIGINT) AS derived
    FROM {{ sex_groups }}
    WHERE list_count([ambos_sexos, hombres, mujeres]) = 2 AND least(ambos_sexos, hombres, mujeres) >= 0
      AND provincia IS NOT NULL AND municipio IS NOT NULL
)
SELECT yr, provincia, municipio, sexo, derived AS population, f.yr IS NOT NULL AS had_row
FROM repairs LEFT JOIN {{ muni_figures }} f USING (yr, provincia, municipio, sexo)
WHERE derived >= 0
