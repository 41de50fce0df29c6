SELECT label, load_date, yr, provincia, municipio, sexo, total
FROM muni_population
JOIN (VALUES ('L''Arvença', 'd''ofici', 2018, DATE '2026-01-15'),
             ('Valdorena', '{' || '{ from_year }} :province', 2024, DATE '2026-01-16'),
             ('x'' OR ''1''=''1', 'other', 2018, DATE '2026-01-17')) requests(provincia, label, from_year, load_date)
USING (provincia)
WHERE yr >= from_year
