SELECT yr, provincia, municipio, seccion, sexo, all_ages,
       CASE WHEN bands = 6 THEN TRY_CAST(people AS BIGINT) END AS band_sum, (6 - bands)::INT AS missing_bands
FROM (
    SELECT yr, provincia, municipio, seccion, sexo, max(population) FILTER (edad = 'Todas las edades') AS all_ages,
           count(population) FILTER (is_band) AS bands, sum(population) FILTER (is_band) AS people
    FROM (SELECT *, edad IN ('0-14', '15-29', '30-44', '45-59', '60-74', '75+') AS is_band FROM {{ age_figures }})
    GROUP BY ALL
)
WHERE all_ages IS NULL OR bands < 6 OR all_ages <> people
