WITH feed AS (
    SELECT DISTINCT correction_id, channel, received_at, issued_at, if(issued_at IS NULL, NULL, correction_id) AS dated_id
    FROM corrections
), paired AS (
    SELECT *, CASE WHEN issued_at IS NULL THEN coalesce(lag(dated_id IGNORE NULLS) OVER arrival, lead(dated_id IGNORE NULLS) OVER arrival) END AS estimated_from
    FROM feed
    WINDOW arrival AS (PARTITION BY channel ORDER BY received_at, correction_id)
)
SELECT own.correction_id, own.channel, own.received_at,
       coalesce(own.issued_at, own.received_at - (model.received_at - model.issued_at)) AS issued_at, own.estimated_from
FROM paired own
LEFT JOIN feed model ON model.correction_id = own.estimated_from
