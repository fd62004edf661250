WITH uses AS (
    SELECT hashtag, ts, lag(ts) OVER (PARTITION BY hashtag ORDER BY ts) AS previous
    FROM posts JOIN text_hashtags USING (text)
    WHERE ts IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (ts > previous + INTERVAL 30 MINUTES)
            OVER (PARTITION BY hashtag ORDER BY ts) AS episode
    FROM uses
)
SELECT hashtag, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n
FROM numbered
GROUP BY hashtag, episode
