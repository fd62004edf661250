WITH board AS (
    SELECT sentiment || '|' || topic AS key, count(*) AS n
    FROM scored_topic_posts
    GROUP BY ALL
    ORDER BY n DESC, key
    LIMIT 10
)
SELECT
    concat('[', string_agg('''' || key || '''', ', ' ORDER BY n DESC, key), ']') AS label,
    concat('[', string_agg(n, ', ' ORDER BY n DESC, key), ']') AS data
FROM board
