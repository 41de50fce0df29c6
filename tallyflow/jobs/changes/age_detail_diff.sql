SELECT provincia, municipio, seccion, sexo, edad, o.total AS old_total, n.total AS new_total,
       CASE WHEN o.yr IS NULL THEN 'NUEVO' WHEN n.yr IS NULL THEN 'ELIMINADO' ELSE 'MODIFICADO' END AS TIPO_CAMBIO
FROM (FROM age_population WHERE yr = 2024) o
FULL JOIN (FROM age_population WHERE yr = 2025) n USING (provincia, municipio, seccion, sexo, edad)
WHERE o.yr IS NULL OR n.yr IS NULL OR o.total IS DISTINCT FROM n.total
