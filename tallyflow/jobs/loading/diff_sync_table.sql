WITH figures AS {{ muni_figures }}
SELECT provincia, municipio, sexo, n.population,
       CASE WHEN o.yr IS NOT NULL AND o.population IS NOT DISTINCT FROM n.population THEN 2024 ELSE 2025 END AS changed_in
FROM (FROM figures WHERE yr = 2025) n LEFT JOIN (FROM figures WHERE yr = 2024) o USING (provincia, municipio, sexo)
WHERE provincia IS NOT NULL AND municipio IS NOT NULL AND sexo IS NOT NULL
