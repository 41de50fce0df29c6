WITH once AS (
    SELECT DISTINCT correction_id, received_at, yr, provincia, municipio, sexo, total,
           yr IS NOT NULL AND provincia IS NOT NULL AND municipio IS NOT NULL AND sexo IS NOT NULL AS keyed
    FROM corrections
), standing AS (
    FROM once
    QUALIFY NOT keyed OR 1 = row_number() OVER (
        PARTITION BY yr, provincia, municipio, sexo ORDER BY received_at DESC, correction_id DESC)
)
SELECT 'before' AS read_name, *, NULL::BIGINT AS correction_id FROM muni_population
UNION ALL
SELECT 'after', yr, provincia, municipio, sexo, if(correction_id IS NULL, p.total, c.total), correction_id
FROM muni_population p FULL JOIN standing c USING (yr, provincia, municipio, sexo)
