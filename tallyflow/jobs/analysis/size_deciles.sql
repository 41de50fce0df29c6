WITH dealt AS (
    SELECT yr, provincia, municipio, population, ntile(10) OVER (PARTITION BY yr ORDER BY population, provincia, municipio) AS decile
    FROM {{ muni_figures }}
    WHERE sexo = 'Ambos sexos' AND population IS NOT NULL AND provincia IS NOT NULL AND municipio IS NOT NULL
)
SELECT own.*, earlier.decile AS previous_decile
FROM dealt own
LEFT JOIN dealt earlier ON earlier.provincia = own.provincia AND earlier.municipio = own.municipio AND earlier.yr = own.yr - 1
