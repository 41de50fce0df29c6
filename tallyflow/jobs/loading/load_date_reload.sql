WITH dated AS (
    SELECT output_name, nullif(provincia, '') AS provincia, nullif(municipio, '') AS municipio,
           nullif(sexo, '') AS sexo, nullif(total, '') AS total,
           make_date(least(greatest(yr, 2018), 2025) + 1, 1, 15) AS load_date
    FROM muni_population p, (VALUES ('historic'), ('raw')) outputs(output_name)
    WHERE output_name = 'historic' OR p.sexo NOT IN ('', 'Ambos sexos')
), reloaded AS (
    SELECT DISTINCT * FROM dated
    WHERE year(load_date) IN (2022, 2025, 2026) AND provincia IS NOT NULL AND municipio IS NOT NULL AND sexo IS NOT NULL
)
FROM reloaded
UNION ALL
FROM dated ANTI JOIN reloaded USING (output_name, load_date) WHERE year(load_date) NOT IN (2020, 2026)
