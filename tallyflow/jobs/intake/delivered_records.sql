WITH split AS {{ split_lines }},
headers AS (
    SELECT delivery_id, line AS header, [lower(name) FOR name IN fields] AS names
    FROM split WHERE line_no = 1 AND fields IS NOT NULL
)
SELECT delivery_id, line_no, yr, received_at, fields, len(fields) = len(names) AS complete,
       fields[list_position(names, 'provincia')] AS provincia, fields[list_position(names, 'municipio')] AS municipio,
       fields[list_position(names, 'sexo')] AS sexo, fields[list_position(names, 'total')] AS total
FROM split JOIN headers USING (delivery_id)
WHERE line_no > 1 AND line <> '' AND line <> header AND fields IS NOT NULL
