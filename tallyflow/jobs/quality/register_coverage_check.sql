WITH files AS (SELECT yr, provincia, municipio, count(*) AS n FROM muni_population GROUP BY ALL),
register AS (SELECT edition AS yr, provincia, municipio, count(*) AS n FROM muni_register GROUP BY ALL)
SELECT yr, provincia, municipio, coalesce(f.n, 0) AS file_rows, coalesce(r.n, 0) AS register_rows,
       CASE WHEN r.n IS NULL THEN 'not_in_register' WHEN f.n IS NULL THEN 'not_in_file' ELSE 'ambiguous' END AS problem
FROM files f FULL JOIN register r USING (yr, provincia, municipio)
WHERE yr IN (SELECT edition FROM muni_register) AND provincia IS NOT NULL AND municipio IS NOT NULL
  AND (f.n IS NULL OR r.n IS NULL OR r.n > 1)
