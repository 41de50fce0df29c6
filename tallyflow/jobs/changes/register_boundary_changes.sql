SELECT muni_id,
       CASE WHEN o.edition IS NULL THEN 'NUEVO' WHEN n.edition IS NULL THEN 'ELIMINADO' ELSE 'MODIFICADO' END AS TIPO_CAMBIO,
       o.area_km2 AS old_area_km2, n.area_km2 AS new_area_km2,
       concat_ws(',',
           CASE WHEN o.area_km2 IS DISTINCT FROM n.area_km2 THEN 'area_km2' END,
           CASE WHEN o.centre IS DISTINCT FROM n.centre THEN 'centre' END,
           CASE WHEN o.postal_codes IS DISTINCT FROM n.postal_codes THEN 'postal_codes' END) AS changed_columns
FROM (FROM muni_register WHERE edition = 2024) o FULL JOIN (FROM muni_register WHERE edition = 2025) n USING (muni_id)
WHERE TIPO_CAMBIO <> 'MODIFICADO' OR changed_columns <> ''
