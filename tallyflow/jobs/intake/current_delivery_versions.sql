WITH RECURSIVE traced AS (
    SELECT delivery_id, delivery_id AS original_id, 0 AS generation
    FROM deliveries d WHERE NOT EXISTS (FROM deliveries r WHERE r.delivery_id = d.replaces_id)
    UNION ALL
    SELECT d.delivery_id, original_id, generation + 1 FROM deliveries d JOIN traced t ON d.replaces_id = t.delivery_id
)
SELECT delivery_id, original_id, generation,
       original_id IS NOT NULL
       AND row_number() OVER (PARTITION BY original_id ORDER BY received_at DESC, delivery_id DESC) = 1 AS is_current
FROM deliveries LEFT JOIN traced USING (delivery_id)
