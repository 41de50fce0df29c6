SELECT provincia, municipio, seccion, sum(olds)::BIGINT AS old_rows, sum(news)::BIGINT AS new_rows,
       CASE WHEN old_rows = 0 THEN 'NUEVO' WHEN new_rows = 0 THEN 'ELIMINADO' ELSE 'MODIFICADO' END AS TIPO_CAMBIO
FROM (
    SELECT provincia, municipio, seccion, count(*) FILTER (yr = 2024) AS olds, count(*) FILTER (yr = 2025) AS news
    FROM age_population
    GROUP BY provincia, municipio, seccion, sexo, edad, total
)
GROUP BY provincia, municipio, seccion
HAVING bool_or(olds <> news)
