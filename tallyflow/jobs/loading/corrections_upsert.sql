WITH feed AS (SELECT DISTINCT * FROM corrections WHERE yr = 2025),
winners AS (
    SELECT provincia, municipio, sexo, total, correction_id
    FROM feed
    QUALIFY provincia IS NULL OR municipio IS NULL OR sexo IS NULL OR 1 = row_number() OVER (
        PARTITION BY provincia, municipio, sexo
        ORDER BY date_trunc('quarter', received_at) DESC, issued_at DESC NULLS LAST, correction_id DESC
    )
),
published AS (SELECT provincia, municipio, sexo, total, NULL::BIGINT AS correction_id FROM muni_population WHERE yr = 2025)
SELECT * FROM published ANTI JOIN winners USING (provincia, municipio, sexo)
UNION ALL
SELECT winners.* FROM winners LEFT JOIN published USING (provincia, municipio, sexo)
