SELECT muni_id, provincia, municipio, trim(code, ' ') AS postal_code
FROM (SELECT *, unnest(postal_codes) AS code FROM muni_register WHERE edition = 2025)
WHERE regexp_full_match(trim(code, ' '), '[0-9]{5}')
