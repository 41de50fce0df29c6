SELECT * FROM muni_population WHERE yr >= 2021 AND sexo <> 'Ambos sexos'
