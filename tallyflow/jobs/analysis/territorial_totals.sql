SELECT yr, ['provincia', 'comunidad', NULL, 'country'][grouping(comunidad, provincia) + 1] AS area_level, comunidad, provincia,
       count(*) AS municipalities, TRY_CAST(sum(g.hombres) AS BIGINT) AS hombres, TRY_CAST(sum(g.mujeres) AS BIGINT) AS mujeres,
       TRY_CAST(sum(g.hombres) + sum(g.mujeres) AS BIGINT) AS ambos_sexos
FROM {{ sex_groups }} g JOIN provinces USING (provincia)
WHERE municipio IS NOT NULL AND g.hombres IS NOT NULL AND g.mujeres IS NOT NULL
GROUP BY yr, ROLLUP (comunidad, provincia)
