WITH cells AS (
    SELECT yr, unnest(['provincia', 'municipio', 'sexo', 'total']) AS column_name,
           unnest([provincia, municipio, sexo, total]) AS cell
    FROM muni_population
),
commonest AS (
    SELECT yr, column_name, cell AS top_value FROM cells WHERE cell IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY yr, column_name ORDER BY count(*) DESC, cell) = 1
)
SELECT yr, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_count, count(DISTINCT cell) AS distinct_count,
       max(length(cell))::INT AS max_length, top_value
FROM cells LEFT JOIN commonest USING (yr, column_name)
GROUP BY yr, column_name, top_value
