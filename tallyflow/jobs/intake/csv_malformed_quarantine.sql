WITH split AS {{ split_lines }}
SELECT l.delivery_id, l.line_no,
       CASE WHEN h.line IS NULL THEN 'no_header'
            WHEN h.fields IS NULL
              OR NOT list_has_all([lower(name) FOR name IN h.fields], ['provincia', 'municipio', 'sexo', 'total'])
              THEN 'bad_header'
            WHEN l.line = h.line THEN 'repeated_header'
            WHEN s.fields IS NULL THEN 'bad_quoting'
            WHEN len(s.fields) < len(h.fields) THEN 'too_few_fields'
            WHEN len(s.fields) > len(h.fields) THEN 'too_many_fields' END AS reason,
       l.line
FROM delivery_lines l
LEFT JOIN split s ON s.delivery_id = l.delivery_id AND s.line_no = l.line_no
LEFT JOIN split h ON h.delivery_id = l.delivery_id AND h.line_no = 1
WHERE l.line_no > 1 AND l.line <> '' AND reason IS NOT NULL
