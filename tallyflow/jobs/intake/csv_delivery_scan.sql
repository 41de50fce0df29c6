SELECT delivery_id, line_no, yr, provincia, municipio, sexo, total FROM {{ delivered_records }}
