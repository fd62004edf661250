WITH authors AS (
    SELECT
        topic,
        user_id,
        count(*) AS n,
        n / sum(n) OVER (PARTITION BY topic) AS share,
        count(DISTINCT text) AS distinct_texts
    FROM topic_posts
    GROUP BY topic, user_id
)
SELECT
    topic,
    user_id,
    row_number() OVER (PARTITION BY topic ORDER BY n DESC, user_id)::INTEGER AS rank,
    n,
    share,
    distinct_texts
FROM authors
WHERE user_id IS NOT NULL
QUALIFY rank <= 10
