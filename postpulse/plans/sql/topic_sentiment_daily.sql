WITH daily AS (
    SELECT
        topic,
        ts::DATE AS day,
        count(*) FILTER (sentiment = 'positive') AS positive,
        count(*) FILTER (sentiment = 'neutral') AS neutral,
        count(*) FILTER (sentiment = 'negative') AS negative
    FROM scored_topic_posts
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (positive - negative) / (positive + neutral + negative) AS net,
    sum(positive - negative) OVER week / sum(positive + neutral + negative) OVER week AS net_7d
FROM daily
WINDOW week AS (PARTITION BY topic ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
