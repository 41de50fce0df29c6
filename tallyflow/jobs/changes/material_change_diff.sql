WITH tidied AS (
    SELECT yr, lower(trim(provincia, ' ')) AS provincia, lower(trim(municipio, ' ')) AS municipio,
           lower(trim(sexo, ' ')) AS sexo, max({{ number }}) AS n
    FROM muni_population GROUP BY 1, 2, 3, 4
)
SELECT provincia, municipio, sexo, o.n AS old_value, n.n AS new_value,
       CASE WHEN o.yr IS NULL THEN 'NUEVO' WHEN n.yr IS NULL THEN 'ELIMINADO' ELSE 'MODIFICADO' END AS TIPO_CAMBIO
FROM (FROM tidied WHERE yr = 2024) o FULL JOIN (FROM tidied WHERE yr = 2025) n USING (provincia, municipio, sexo)
WHERE provincia <> '' AND municipio <> '' AND sexo <> ''
  AND (o.yr IS NULL OR n.yr IS NULL OR (o.n IS NULL) <> (n.n IS NULL)
       OR abs(n.n::HUGEINT - o.n) > 5 AND abs(n.n::HUGEINT - o.n) * 10 > abs(o.n::HUGEINT))
