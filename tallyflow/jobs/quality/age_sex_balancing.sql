WITH RECURSIVE figures AS (SELECT * EXCLUDE (yr) FROM {{ age_figures }} WHERE yr = 2025 AND population > 0),
cells AS (
    SELECT c.provincia, c.municipio, c.seccion, c.sexo, c.edad, c.population AS reported,
           b.population AS band_target, s.population AS sex_target, [c.provincia, c.municipio, c.seccion] AS section
    FROM figures c
    JOIN (FROM figures WHERE sexo = 'Ambos sexos') b USING (provincia, municipio, seccion, edad)
    JOIN (FROM figures WHERE edad = 'Todas las edades') s
      ON s.provincia = c.provincia AND s.municipio = c.municipio AND s.seccion = c.seccion AND s.sexo = c.sexo
    WHERE c.sexo IN ('Hombres', 'Mujeres') AND c.edad IN ('0-14', '15-29', '30-44', '45-59', '60-74', '75+')
),
unbalanced AS (
    SELECT section
    FROM (
        SELECT *, sum(reported) OVER (PARTITION BY section, edad) <> band_target
               OR sum(reported) OVER (PARTITION BY section, sexo) <> sex_target AS misses
        FROM cells
    )
    GROUP BY section
    HAVING count(*) = 12 AND bool_or(misses) AND sum(band_target) * 3 = sum(sex_target)
),
fitting AS (
    SELECT *, reported::DOUBLE AS fitted, 0 AS step FROM cells WHERE section IN (FROM unbalanced)
    UNION ALL
    SELECT * REPLACE (
        CASE WHEN step % 2 = 0 THEN fitted * band_target / sum(fitted) OVER (PARTITION BY section, edad)
             ELSE fitted * sex_target / sum(fitted) OVER (PARTITION BY section, sexo) END AS fitted,
        step + 1 AS step
    )
    FROM fitting WHERE step < 40
)
SELECT provincia, municipio, seccion, sexo, edad, reported, fitted FROM fitting WHERE step = 40
