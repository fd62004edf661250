SELECT
    topic,
    date_trunc('hour', ts) AS hour_start,
    count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'neutral') AS neutral,
    count(*) FILTER (sentiment = 'negative') AS negative
FROM scored_topic_posts
WHERE ts IS NOT NULL
GROUP BY ALL
