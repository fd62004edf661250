WITH once_each AS (
    SELECT DISTINCT post_id, text FROM english_feed WHERE post_id IS NOT NULL
    UNION ALL
    SELECT post_id, text FROM english_feed WHERE post_id IS NULL
)
SELECT term AS key, count(*) AS n
FROM once_each JOIN text_tokens USING (text) JOIN watched USING (term)
GROUP BY term
