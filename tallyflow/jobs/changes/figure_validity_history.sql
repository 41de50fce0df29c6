WITH loads AS (
    SELECT yr, row_number() OVER (ORDER BY yr) AS load_no, lead(yr) OVER (ORDER BY yr) AS next_yr
    FROM (SELECT DISTINCT yr FROM muni_population)
),
islands AS (
    SELECT *, load_no - row_number() OVER (PARTITION BY provincia, municipio, sexo, population ORDER BY yr) AS island
    FROM {{ muni_figures }} JOIN loads USING (yr)
    WHERE provincia IS NOT NULL AND municipio IS NOT NULL AND sexo IS NOT NULL
)
SELECT provincia, municipio, sexo, row_number() OVER (PARTITION BY provincia, municipio, sexo ORDER BY min(yr))::INT AS version,
       population, min(yr) AS valid_from, last(next_yr ORDER BY yr) AS valid_to
FROM islands
GROUP BY provincia, municipio, sexo, population, island
