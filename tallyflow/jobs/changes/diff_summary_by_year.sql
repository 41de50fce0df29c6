WITH before AS (SELECT * REPLACE (yr + 1 AS yr), true AS present FROM muni_population),
after AS (SELECT *, true AS present FROM muni_population)
SELECT yr, CASE WHEN o.present IS NULL THEN 'NUEVO' WHEN n.present IS NULL THEN 'ELIMINADO' ELSE 'MODIFICADO' END AS TIPO_CAMBIO,
       count(*) AS change_count
FROM before o FULL JOIN after n USING (yr, provincia, municipio, sexo)
WHERE yr IN (SELECT yr FROM before) AND yr IN (SELECT yr FROM after)
  AND (o.present IS NULL OR n.present IS NULL OR o.total IS DISTINCT FROM n.total)
GROUP BY ALL
