WITH dated AS (SELECT ts::DATE AS day, topic, post_id FROM topic_posts WHERE ts IS NOT NULL),
shares AS (
    SELECT day, topic, count(post_id) AS n, n / sum(n) OVER (PARTITION BY day) AS share
    FROM (SELECT DISTINCT day FROM dated)
    CROSS JOIN (SELECT DISTINCT topic FROM topic_tags)
    LEFT JOIN dated USING (day, topic)
    GROUP BY day, topic
)
SELECT
    today.*,
    earlier.share AS previous_share,
    row_number() OVER (PARTITION BY today.day ORDER BY today.n DESC, today.topic)::INTEGER AS rank
FROM shares today
LEFT JOIN shares earlier ON earlier.day = today.day - 1 AND earlier.topic = today.topic
