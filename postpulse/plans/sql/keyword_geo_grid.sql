WITH placed AS (
    SELECT
        (5 * floor(lon / 5))::INTEGER AS west,
        (5 * floor(lat / 5))::INTEGER AS south,
        text IN (SELECT text FROM text_tokens JOIN keywords USING (term)) AS has_keyword
    FROM english_posts
    WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
)
SELECT
    west,
    south,
    count(*) AS posts,
    count(*) FILTER (has_keyword) AS keyword_posts,
    keyword_posts / count(*) AS share
FROM placed
GROUP BY west, south
