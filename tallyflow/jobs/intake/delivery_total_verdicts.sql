WITH places AS (
    SELECT delivery_id, provincia, municipio,
           max({{ number }}) FILTER (sexo = 'Ambos sexos') AS both_sexes,
           max({{ number }}) FILTER (sexo = 'Hombres')::HUGEINT
               + max({{ number }}) FILTER (sexo = 'Mujeres') AS men_and_women
    FROM {{ delivered_records }}
    GROUP BY ALL
)
SELECT d.delivery_id, sender, count(p.delivery_id) AS groups_checked,
       count(p.delivery_id) FILTER (both_sexes IS NULL OR men_and_women IS NULL) AS incomplete,
       count(*) FILTER (both_sexes <> men_and_women) AS unbalanced,
       bool_and(coalesce(both_sexes = men_and_women, false)) AS passed
FROM deliveries d LEFT JOIN places p ON d.delivery_id = p.delivery_id
GROUP BY ALL
