SELECT yr, provincia, municipio, seccion, sexo, edad, total
FROM age_population
SEMI JOIN (FROM corrections WHERE total IS NULL) USING (yr, provincia, municipio, sexo)
