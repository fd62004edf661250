WITH sizes AS (
    SELECT topic, count(post_id) AS n
    FROM (SELECT DISTINCT topic FROM topic_tags) LEFT JOIN topic_posts USING (topic)
    GROUP BY topic
),
meetings AS (
    SELECT one.topic AS topic_a, other.topic AS topic_b, count(*) AS n
    FROM topic_posts one JOIN text_topics other USING (text)
    GROUP BY ALL
)
SELECT
    a.topic AS topic_a,
    b.topic AS topic_b,
    a.n AS n_a,
    b.n AS n_b,
    coalesce(meetings.n, 0) AS n_both,
    n_both / nullif(n_a + n_b - n_both, 0) AS jaccard
FROM sizes a
JOIN sizes b ON a.topic < b.topic
LEFT JOIN meetings ON meetings.topic_a = a.topic AND meetings.topic_b = b.topic
