SELECT yr, provincia, count(*) AS groups_checked, count(*) FILTER (reason = 'incomplete') AS incomplete,
       count(*) FILTER (reason = 'unbalanced') AS unbalanced, avg((reason IS NULL)::INT) AS pass_rate
FROM {{ sex_groups }}
GROUP BY ALL
