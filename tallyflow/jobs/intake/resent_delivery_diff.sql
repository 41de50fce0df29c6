WITH records AS {{ delivered_records }},
readable AS (SELECT delivery_id FROM {{ split_lines }} WHERE line_no = 1 AND fields IS NOT NULL),
resends AS (
    SELECT delivery_id, replaces_id FROM deliveries WHERE delivery_id IN (FROM readable) AND replaces_id IN (FROM readable)
),
before AS (SELECT s.delivery_id, r.* EXCLUDE (delivery_id) FROM resends s JOIN records r ON r.delivery_id = s.replaces_id),
after AS (SELECT * FROM records SEMI JOIN resends USING (delivery_id))
SELECT delivery_id, provincia, municipio, sexo, o.total AS old_total, n.total AS new_total,
       CASE WHEN o.line_no IS NULL THEN 'NUEVO' WHEN n.line_no IS NULL THEN 'ELIMINADO' ELSE 'MODIFICADO' END AS TIPO_CAMBIO
FROM before o FULL JOIN after n USING (delivery_id, provincia, municipio, sexo)
WHERE o.line_no IS NULL OR n.line_no IS NULL OR o.total IS DISTINCT FROM n.total
