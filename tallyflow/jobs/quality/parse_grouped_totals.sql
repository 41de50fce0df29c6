SELECT total, parsed, coalesce(parsed >= 0 AND total = replace(format('{:,}', parsed), ',', '.'), false) AS regular, row_count
FROM (SELECT total, {{ number }} AS parsed, count(*) AS row_count FROM muni_population GROUP BY total)
