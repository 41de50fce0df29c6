-- Every line of a listed delivery with its fields, or null if its quoting is broken. Separators are one character.
WITH patterned AS (
    SELECT delivery_id, line_no, line, yr, received_at,
           CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END || mark AS ended,
           '("(?:[^"]|"")*"|[^"' || regexp_escape(mark) || ']*)' || regexp_escape(mark) AS field
    FROM delivery_lines JOIN (SELECT *, coalesce(nullif(sep, ''), ';') AS mark FROM deliveries) USING (delivery_id)
)
SELECT delivery_id, line_no, line, yr, received_at,
       CASE WHEN regexp_full_match(ended, '(?:' || field || ')*') THEN [
           nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
           FOR f IN regexp_extract_all(ended, field, 1)
       ] END AS fields
FROM patterned
