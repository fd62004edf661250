WITH kinds AS (
    SELECT
        date_trunc('hour', received_at) AS hour_start,
        CASE
            WHEN json_type(doc, '$.text') = 'VARCHAR' THEN 'post'
            WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.text') IS NULL THEN 'notice'
            ELSE 'broken'
        END AS kind,
        row_number() OVER (PARTITION BY value ORDER BY received_at, msg_id) AS delivery
    FROM messages
)
SELECT
    hour_start,
    count(*) AS messages,
    count(*) FILTER (kind = 'post') AS posts,
    count(*) FILTER (kind = 'notice') AS notices,
    count(*) FILTER (kind = 'broken') AS broken,
    count(*) FILTER (kind = 'post' AND delivery > 1) AS repeats
FROM kinds
GROUP BY hour_start
