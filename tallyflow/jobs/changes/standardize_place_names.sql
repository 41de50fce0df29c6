WITH spellings AS (
    SELECT provincia, municipio, count(*) AS row_count,
           [trim(regexp_replace(lower(strip_accents(name)), '[\s\v\x85\p{Z}]+', ' ', 'g'), ' ')
            FOR name IN [provincia, municipio]] AS folded
    FROM muni_population WHERE provincia IS NOT NULL AND municipio IS NOT NULL GROUP BY provincia, municipio
)
SELECT provincia, municipio, row_count, folded[1] AS provincia_key, folded[2] AS municipio_key,
       first(provincia) OVER commonest AS preferred_provincia, first(municipio) OVER commonest AS preferred_municipio
FROM spellings
WINDOW commonest AS (PARTITION BY folded ORDER BY row_count DESC, provincia, municipio)
