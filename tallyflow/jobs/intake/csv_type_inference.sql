WITH declared AS (
    SELECT delivery_id, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS column_name
    FROM {{ split_lines }} WHERE line_no = 1
),
cells AS (
    SELECT delivery_id, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS cell
    FROM {{ delivered_records }} WHERE complete
)
SELECT delivery_id, column_no, column_name, count(cell) AS value_count,
       CASE WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM declared LEFT JOIN cells USING (delivery_id, column_no)
GROUP BY 1, 2, 3
