WITH latest AS (
    SELECT yr, provincia, municipio, sexo, {{ number }} AS population
    FROM corrections
    WHERE sexo IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY yr, provincia, municipio, sexo ORDER BY issued_at DESC NULLS LAST, correction_id DESC
    ) = 1
),
corrected AS (
    SELECT yr, provincia, municipio,
           max(population) FILTER (sexo = 'Ambos sexos') AS ambos_sexos,
           max(population) FILTER (sexo = 'Hombres') AS hombres,
           max(population) FILTER (sexo = 'Mujeres') AS mujeres
    FROM (
        FROM latest
        UNION ALL
        FROM {{ muni_figures }} ANTI JOIN latest USING (yr, provincia, municipio, sexo)
    )
    GROUP BY ALL
)
SELECT yr, provincia, municipio, coalesce(published.reason, 'sound') AS published_verdict,
       CASE WHEN c.ambos_sexos IS NULL OR c.hombres IS NULL OR c.mujeres IS NULL THEN 'incomplete'
            WHEN c.ambos_sexos <> c.hombres::HUGEINT + c.mujeres THEN 'unbalanced'
            ELSE 'sound' END AS corrected_verdict,
       c.ambos_sexos, c.hombres, c.mujeres
FROM {{ sex_groups }} published JOIN corrected c USING (yr, provincia, municipio)
WHERE published_verdict <> corrected_verdict
