WITH hourly AS (
    SELECT
        topic,
        date_trunc('hour', ts) AS hour_start,
        count(*) AS n,
        count(*) FILTER (sentiment = 'negative') AS negative
    FROM scored_topic_posts
    WHERE ts IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        coalesce(sum(n) OVER past, 0)::BIGINT AS prior_n,
        coalesce(sum(negative) OVER past, 0)::BIGINT AS prior_negative,
        (negative + prior_negative) / (n + prior_n) AS p
    FROM hourly
    WINDOW past AS (
        PARTITION BY topic ORDER BY hour_start
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
    )
)
SELECT
    * EXCLUDE (p),
    CASE WHEN prior_n > 0 AND p > 0 AND p < 1
        THEN (negative / n - prior_negative / prior_n) / sqrt(p * (1 - p) * (1 / n + 1 / prior_n))
    END AS z
FROM compared
