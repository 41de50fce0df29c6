SELECT yr, provincia, municipio, seccion, sexo, edad, max({{ number }}) AS population
FROM age_population
GROUP BY ALL
