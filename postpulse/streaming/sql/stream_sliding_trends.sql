WITH counts AS (
    SELECT
        time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(earlier) AS window_start,
        hashtag,
        count(*) AS n
    FROM posts JOIN text_hashtag_uses USING (text), unnest([0, 15, 30, 45]) AS starts(earlier)
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    window_start,
    hashtag,
    row_number() OVER (PARTITION BY window_start ORDER BY n DESC, hashtag)::INTEGER AS rank,
    n
FROM counts
QUALIFY rank <= 10
