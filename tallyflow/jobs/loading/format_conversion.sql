SELECT unnest(['parquet', 'orc', 'json']) AS file_format, * FROM corrections
UNION ALL
SELECT 'csv', correction_id, issued_at, received_at, yr, nullif(provincia, ''), nullif(municipio, ''),
       nullif(sexo, ''), nullif(total, ''), nullif(channel, ''), nullif(note, '')
FROM corrections
