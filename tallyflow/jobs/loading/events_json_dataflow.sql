SELECT event_id, user_id, event_type, ts::DATE AS event_date, hour(ts)::INT AS event_hour, k
FROM (
    SELECT *, CASE WHEN json_type(body, '$.k') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(body ->> '$.k' AS BIGINT) END AS k
    FROM (SELECT *, CASE WHEN json_valid(props) THEN props END AS body FROM events)
)
WHERE ts IS NOT NULL AND k IS NOT NULL AND event_type <> 'error'
