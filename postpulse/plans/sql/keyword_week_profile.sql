WITH slots AS (
    SELECT isodow(ts)::INTEGER AS weekday, hour(ts)::INTEGER AS hour_of_day, count(*) AS posts
    FROM english_posts
    WHERE ts IS NOT NULL
    GROUP BY ALL
),
uses AS (
    SELECT isodow(ts) AS weekday, hour(ts) AS hour_of_day, term, count(*) AS counted
    FROM post_tokens
    GROUP BY ALL
)
SELECT
    term AS keyword,
    slots.weekday,
    slots.hour_of_day,
    coalesce(counted, 0) AS n,
    posts,
    1000 * n / posts AS per_thousand
FROM slots CROSS JOIN keywords LEFT JOIN uses USING (weekday, hour_of_day, term)
