SELECT yr, provincia, municipio, sexo, max({{ number }}) AS population
FROM muni_population
GROUP BY ALL
