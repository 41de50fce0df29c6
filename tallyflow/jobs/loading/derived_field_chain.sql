SELECT provincia, municipio, sexo, n AS total, total AS total_text,
       CASE WHEN n IS NULL THEN NULL WHEN n < 1000 THEN 'small' WHEN n < 20000 THEN 'medium' ELSE 'large' END AS size_band,
       municipio || ' (' || provincia || ')' AS place, 'demography' AS domain
FROM (SELECT *, {{ number }} AS n FROM muni_population WHERE yr = 2025)
