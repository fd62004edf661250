WITH hourly AS (
    SELECT hashtag, date_trunc('hour', ts) AS hour_start, count(*) AS n
    FROM posts JOIN text_hashtags USING (text)
    WHERE ts IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(sum(n) OVER past, 0)::BIGINT AS prior
    FROM hourly
    WINDOW past AS (
        PARTITION BY hashtag ORDER BY hour_start
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
    )
)
SELECT *, 24 * n / (prior + 24) AS ratio
FROM compared
WHERE ratio >= 5 AND hour_start >= (SELECT min(ts) FROM posts) + INTERVAL 24 HOURS
