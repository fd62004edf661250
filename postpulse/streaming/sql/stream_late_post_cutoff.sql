WITH uses AS (
    SELECT date_trunc('hour', ts) AS hour_start, term, received_at
    FROM feed_tokens JOIN watched USING (term)
    WHERE ts IS NOT NULL
)
SELECT
    hour_start,
    term,
    count(*) FILTER (received_at <= hour_start + INTERVAL 70 MINUTES) AS n,
    count(*) FILTER (received_at > hour_start + INTERVAL 70 MINUTES) AS late_n
FROM uses
GROUP BY hour_start, term
