WITH deliveries AS (
    SELECT text, row_number() OVER (PARTITION BY post_id) AS delivery FROM english_posts
)
SELECT
    term,
    count(*) AS n,
    count(*) FILTER (delivery = 1 AND NOT starts_with(text, 'RT @')) AS original,
    count(*) FILTER (delivery = 1 AND starts_with(text, 'RT @')) AS reposted,
    count(*) FILTER (delivery > 1) AS redelivered
FROM deliveries JOIN text_tokens USING (text) JOIN watched USING (term)
GROUP BY term
