WITH used AS (
    SELECT *, regexp_extract(text, '^RT @([A-Za-z0-9_]+): ', 1) AS name
    FROM distinct_posts
    WHERE ts IS NOT NULL AND text IS NOT NULL
),
reposts AS (SELECT *, substr(text, length(name) + 7) AS body FROM used WHERE name <> ''),
traced AS (
    SELECT source.post_id, source.ts AS posted_at, repost.user_id, repost.ts
    FROM reposts repost JOIN used source ON lower(source.handle) = lower(repost.name)
    WHERE source.name = '' AND source.ts <= repost.ts
        AND if(ends_with(body, '…'), starts_with(source.text, body[:-2]), source.text = body)
    QUALIFY row_number()
        OVER (PARTITION BY repost.post_id ORDER BY source.ts DESC, source.post_id DESC) = 1
)
SELECT
    post_id,
    count(*) AS reposts,
    count(DISTINCT user_id) AS reposters,
    count(*) FILTER (ts <= posted_at + INTERVAL 60 MINUTES) AS first_hour,
    max(ts) AS last_ts
FROM traced
GROUP BY post_id
