WITH authors AS (
    SELECT
        topic,
        count(*) AS written,
        count(*) FILTER (sentiment = 'positive') - count(*) FILTER (sentiment = 'negative') AS net
    FROM scored_topic_posts
    WHERE user_id IS NOT NULL
    GROUP BY topic, user_id
)
SELECT
    topic,
    sum(written)::BIGINT AS n,
    sum(net) / sum(written) AS post_net,
    count(*) FILTER (net > 0) AS positive_authors,
    count(*) FILTER (net = 0) AS neutral_authors,
    count(*) FILTER (net < 0) AS negative_authors
FROM authors
GROUP BY topic
