"""Two small yearly CSV samples. Place names and figures are synthetic test data."""

CSV_2024 = """\
provincia;municipio;sexo;total
Norte;Álamo;Ambos sexos;2.100
Norte;Álamo;Hombres;1.000
Norte;Álamo;Mujeres;1.100
Norte;Brezo;Ambos sexos;90
Norte;Brezo;Hombres;40
Norte;Brezo;Mujeres;50
"""

CSV_2025 = """\
provincia;municipio;sexo;total
Norte;Álamo;Ambos sexos;2.150
Norte;Álamo;Hombres;1.050
Norte;Álamo;Mujeres;1.100
Sur;Cedro;Ambos sexos;31
Sur;Cedro;Hombres;10
Sur;Cedro;Mujeres;20
Sur;Duna;Ambos sexos;7
Sur;Duna;Hombres;7
"""
