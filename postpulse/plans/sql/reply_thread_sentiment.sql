WITH RECURSIVE stored AS MATERIALIZED (
    SELECT post_id, reply_to, sentiment FROM distinct_posts LEFT JOIN text_scores USING (text)
),
threads AS (
    SELECT post_id AS root_id, post_id, 0 AS steps, sentiment
    FROM stored
    WHERE reply_to IS NULL OR reply_to NOT IN (SELECT post_id FROM stored)
    UNION ALL
    SELECT root_id, stored.post_id, steps + 1, stored.sentiment
    FROM threads JOIN stored ON stored.reply_to = threads.post_id
)
SELECT
    root_id,
    count(*) AS replies,
    max(steps) AS depth,
    count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'neutral') AS neutral,
    count(*) FILTER (sentiment = 'negative') AS negative
FROM threads
WHERE steps > 0
GROUP BY root_id
