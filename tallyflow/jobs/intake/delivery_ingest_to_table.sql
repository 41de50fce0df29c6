SELECT provincia, municipio, sexo, {{ number }} AS population, delivery_id
FROM {{ delivered_records }} r
WHERE yr = 2025 AND provincia IS NOT NULL AND municipio IS NOT NULL AND sexo <> 'Ambos sexos'
  AND NOT EXISTS (FROM deliveries d WHERE d.replaces_id = r.delivery_id)
QUALIFY row_number() OVER (
    PARTITION BY provincia, municipio, sexo ORDER BY received_at DESC, delivery_id DESC, line_no DESC
) = 1
