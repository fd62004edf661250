WITH counts AS (
    SELECT time_bucket(INTERVAL 2 SECONDS, received_at) AS interval_start, term, count(*) AS n
    FROM line_tokens JOIN watched_hashtags USING (term)
    GROUP BY ALL
),
totals AS (
    SELECT
        interval_start,
        term AS key,
        n,
        coalesce(sum(n) OVER (PARTITION BY term ORDER BY interval_start), 0)::BIGINT AS total
    FROM (SELECT DISTINCT interval_start FROM counts)
    CROSS JOIN watched_hashtags
    LEFT JOIN counts USING (interval_start, term)
)
SELECT *, row_number() OVER (PARTITION BY interval_start ORDER BY total DESC, key)::INTEGER AS rank
FROM totals
QUALIFY n IS NOT NULL
