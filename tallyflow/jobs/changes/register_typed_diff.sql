SELECT muni_id, municipio, coalesce(one_sided, 'MODIFICADO') AS TIPO_CAMBIO,
       CASE WHEN one_sided IS NULL THEN changed END AS changed_columns
FROM (
    SELECT muni_id, CASE WHEN n.edition IS NULL THEN o.municipio ELSE n.municipio END AS municipio,
           CASE WHEN o.edition IS NULL THEN 'NUEVO' WHEN n.edition IS NULL THEN 'ELIMINADO' END AS one_sided,
           concat_ws(',',
               CASE WHEN o.provincia IS DISTINCT FROM n.provincia THEN 'provincia' END,
               CASE WHEN o.municipio IS DISTINCT FROM n.municipio THEN 'municipio' END,
               CASE WHEN o.area_km2 IS DISTINCT FROM n.area_km2 THEN 'area_km2' END,
               CASE WHEN o.founded_on IS DISTINCT FROM n.founded_on THEN 'founded_on' END,
               CASE WHEN o.centre IS DISTINCT FROM n.centre THEN 'centre' END,
               CASE WHEN o.postal_codes IS DISTINCT FROM n.postal_codes THEN 'postal_codes' END) AS changed
    FROM (FROM muni_register WHERE edition = 2024) o FULL JOIN (FROM muni_register WHERE edition = 2025) n USING (muni_id)
)
WHERE one_sided IS NOT NULL OR changed <> ''
