WITH RECURSIVE notices AS (
    SELECT *, row_number() OVER (ORDER BY yr, change_id) AS position FROM name_changes
    WHERE yr IS NOT NULL AND provincia IS NOT NULL AND old_name IS NOT NULL AND new_name IS NOT NULL
),
linked AS (
    SELECT *, (SELECT min(s.position) FROM notices s
               WHERE s.provincia = n.provincia AND s.old_name = n.new_name AND s.position > n.position) AS successor
    FROM notices n
),
followed AS (
    SELECT position, new_name AS final_name, 1 AS hops, coalesce(kind = 'merged', false) AS merged
    FROM linked WHERE successor IS NULL
    UNION ALL
    SELECT l.position, final_name, hops + 1, merged OR coalesce(kind = 'merged', false)
    FROM linked l JOIN followed f ON l.successor = f.position
)
SELECT * FROM notices JOIN followed USING (position)
