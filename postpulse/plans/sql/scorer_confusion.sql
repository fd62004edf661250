WITH labels AS (SELECT unnest(['positive', 'neutral', 'negative']) AS label),
verdicts AS (
    SELECT post_id, sentiment AS verdict
    FROM (SELECT DISTINCT * FROM post_ratings WHERE sentiment IN (SELECT label FROM labels))
    GROUP BY post_id, sentiment
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY post_id)
),
rated AS (
    SELECT post_id, verdict, sentiment AS scored
    FROM distinct_posts JOIN verdicts USING (post_id) JOIN text_scores USING (text)
)
SELECT
    verdict,
    scored,
    count(post_id) AS n,
    n / nullif(sum(n) OVER (PARTITION BY verdict), 0) AS share
FROM labels AS a(verdict) CROSS JOIN labels AS b(scored) LEFT JOIN rated USING (verdict, scored)
GROUP BY verdict, scored
