WITH loads AS (SELECT provincia, municipio, sexo, total, yr AS source_yr FROM muni_population WHERE sexo <> 'Ambos sexos'),
stored AS (SELECT * FROM loads WHERE source_yr = 2025),
incoming AS (SELECT * FROM loads WHERE source_yr = 2023),
conflicts AS (
    SELECT 1 FROM incoming SEMI JOIN stored USING (provincia, municipio, sexo)
    GROUP BY provincia, municipio, sexo HAVING count(*) > 1
),
accepted AS (SELECT * FROM incoming WHERE NOT EXISTS (FROM conflicts))
SELECT * FROM stored ANTI JOIN accepted USING (provincia, municipio, sexo)
UNION ALL
SELECT accepted.* FROM accepted LEFT JOIN stored USING (provincia, municipio, sexo)
