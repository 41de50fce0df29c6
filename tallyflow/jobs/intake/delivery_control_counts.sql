WITH counted AS (
    SELECT l.delivery_id, count(*) FILTER (l.line_no > 1 AND l.line <> '' AND l.line IS DISTINCT FROM h.line) AS found
    FROM delivery_lines l LEFT JOIN (FROM delivery_lines WHERE line_no = 1) h USING (delivery_id)
    GROUP BY ALL
)
SELECT delivery_id, declared_rows, coalesce(found, 0) AS data_lines,
       CASE WHEN received_at IS NULL THEN 'no_manifest' WHEN found IS NULL THEN 'no_lines'
            WHEN declared_rows IS NULL THEN 'undeclared' WHEN found < declared_rows THEN 'short'
            WHEN found > declared_rows THEN 'long' ELSE 'ok' END AS status
FROM deliveries FULL JOIN counted USING (delivery_id)
