WITH RECURSIVE units AS (SELECT unit_id, parent_id, {{ number }} AS published FROM settlements),
placed AS (
    SELECT unit_id, [unit_id] AS path FROM units u WHERE NOT EXISTS (FROM units p WHERE p.unit_id = u.parent_id)
    UNION ALL
    SELECT u.unit_id, list_append(path, u.unit_id) FROM units u JOIN placed p ON u.parent_id = p.unit_id
),
rolled AS (
    SELECT above AS unit_id, count(*) AS leaves,
           CASE WHEN count(published) = count(*) THEN TRY_CAST(sum(published) AS BIGINT) END AS leaf_sum
    FROM (
        SELECT unnest(path) AS above, published FROM placed JOIN units u USING (unit_id)
        WHERE NOT EXISTS (FROM units c WHERE c.parent_id = u.unit_id)
    )
    GROUP BY 1
)
SELECT unit_id, published, (len(path) - 1)::INT AS depth, leaves, leaf_sum,
       CASE WHEN path IS NULL THEN 'cycle' WHEN published IS NULL OR leaf_sum IS NULL THEN 'incomplete'
            WHEN published <> leaf_sum THEN 'mismatch' ELSE 'ok' END AS status
FROM units LEFT JOIN placed USING (unit_id) LEFT JOIN rolled USING (unit_id)
