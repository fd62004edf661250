-- Walks through each keyword's hours one at a time, carrying the alert that is open.
WITH RECURSIVE hours AS (
    SELECT date_trunc('hour', ts) AS hour_start, count(*) AS size
    FROM english_posts
    WHERE ts IS NOT NULL
    GROUP BY ALL
),
uses AS (
    SELECT date_trunc('hour', ts) AS hour_start, term, count(*) AS n FROM post_tokens GROUP BY ALL
),
series AS MATERIALIZED (
    SELECT
        term,
        hour_start,
        coalesce(n, 0) AS n,
        row_number() OVER (PARTITION BY term ORDER BY hour_start) AS step,
        coalesce(n, 0) * sum(size) OVER earlier AS rate,
        sum(coalesce(n, 0)) OVER earlier * size AS norm
    FROM hours CROSS JOIN keywords LEFT JOIN uses USING (hour_start, term)
    WINDOW earlier AS (
        PARTITION BY term ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
walk AS (
    SELECT term, 1::BIGINT AS step, NULL::TIMESTAMP AS was_open, NULL::TIMESTAMP AS is_open
    FROM keywords
    UNION ALL
    SELECT
        s.term,
        s.step,
        w.is_open,
        CASE
            WHEN w.is_open IS NULL AND s.n >= 2 AND s.rate >= 2 * s.norm THEN s.hour_start
            WHEN s.rate > s.norm THEN w.is_open
        END
    FROM walk w JOIN series s ON s.term = w.term AND s.step = w.step + 1
)
SELECT
    term AS keyword,
    coalesce(is_open, was_open) AS opened_at,
    min(hour_start) FILTER (is_open IS NULL) AS closed_at,
    (sum(n) FILTER (is_open IS NOT NULL))::BIGINT AS n
FROM walk JOIN series USING (term, step)
WHERE opened_at IS NOT NULL
GROUP BY term, opened_at
