WITH batch AS (
    SELECT yr, provincia, municipio, sexo, total FROM corrections
    WHERE yr = 2024 AND provincia IS NOT NULL AND municipio IS NOT NULL AND sexo IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY provincia, municipio, sexo ORDER BY issued_at DESC NULLS LAST, correction_id DESC
    ) = 1
)
SELECT yr, provincia, municipio, sexo, if(batch.yr IS NULL, stored.total, batch.total) AS total
FROM muni_population AS stored FULL JOIN batch USING (yr, provincia, municipio, sexo)
