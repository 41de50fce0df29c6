SELECT save_mode,
       CASE WHEN save_mode = 'overwrite' THEN 0 ELSE (SELECT count(*) FROM muni_population WHERE yr = 2024) END AS rows_2024,
       CASE WHEN save_mode IN ('overwrite', 'append') THEN (SELECT count(*) FROM muni_population WHERE yr = 2025)
            ELSE 0 END AS rows_2025,
       save_mode IN ('error', 'errorifexists') AS refused
FROM (SELECT unnest(['overwrite', 'append', 'ignore', 'error', 'errorifexists']) AS save_mode)
