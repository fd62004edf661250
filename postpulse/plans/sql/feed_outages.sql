WITH gaps AS (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_from, received_at AS resumed_at
    FROM raw_posts
    QUALIFY resumed_at > silent_from + INTERVAL 10 MINUTES
)
SELECT
    silent_from,
    resumed_at,
    date_diff('microsecond', silent_from, resumed_at) / 1e6 AS gap_seconds,
    count(*) AS rush
FROM gaps
JOIN raw_posts ON received_at >= resumed_at AND received_at < resumed_at + INTERVAL 5 MINUTES
GROUP BY ALL
