WITH keys AS (
    SELECT 'hashtags' AS board, term AS key FROM feed_tokens JOIN watched_hashtags USING (term)
    UNION ALL
    SELECT 'keywords', term FROM feed_tokens JOIN keywords USING (term)
    UNION ALL
    SELECT 'sentiment', sentiment || '|' || topic
    FROM english_feed JOIN text_topics USING (text) JOIN text_scores USING (text)
),
totals AS (SELECT board, key, count(*) AS n FROM keys GROUP BY ALL)
SELECT board, row_number() OVER (PARTITION BY board ORDER BY n DESC, key)::INTEGER AS rank, key, n
FROM totals
QUALIFY rank <= 10
