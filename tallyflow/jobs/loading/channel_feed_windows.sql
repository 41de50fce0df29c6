SELECT correction_id, channel, received_at,
       row_number() OVER arrival AS arrival_no,
       lag(correction_id) OVER arrival AS previous_id,
       lead(correction_id) OVER arrival AS next_id,
       count(*) FILTER (total IS NULL) OVER (arrival ROWS 99 PRECEDING) AS recent_withdrawals,
       count(*) OVER (PARTITION BY channel ORDER BY received_at RANGE INTERVAL 1 HOUR PRECEDING) AS hour_count,
       rank() OVER (PARTITION BY channel ORDER BY issued_at NULLS FIRST) AS issue_rank
FROM (SELECT DISTINCT * FROM corrections)
WINDOW arrival AS (PARTITION BY channel ORDER BY received_at, correction_id)
