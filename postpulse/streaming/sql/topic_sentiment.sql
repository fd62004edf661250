WITH totals AS (
    SELECT sentiment || '|' || topic AS key, count(*) AS n
    FROM english_feed JOIN text_topics USING (text) JOIN text_scores USING (text)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY n DESC, key)::INTEGER AS rank, key, n
FROM totals
QUALIFY rank <= 10
