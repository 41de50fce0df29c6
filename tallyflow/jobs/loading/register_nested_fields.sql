SELECT *, len(clean_codes)::INT AS code_count
FROM (
    SELECT muni_id, centre.altitude_m AS altitude_m,
           sqrt(centre.x_km * centre.x_km + centre.y_km * centre.y_km) AS origin_km,
           area_km2 * 100 AS area_ha, (floor(year(founded_on) / 10) * 10)::INT AS founded_decade,
           list_sort(list_distinct([trim(c, ' ') FOR c IN coalesce(postal_codes, []) IF trim(c, ' ') <> ''])) AS clean_codes
    FROM muni_register
    WHERE edition = 2025
)
