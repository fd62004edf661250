WITH sums AS (
    SELECT topic, word, count(*) AS n, sum(points)::BIGINT AS points
    FROM topic_posts JOIN text_word_points USING (text)
    GROUP BY ALL
)
SELECT
    topic,
    word,
    if(points > 0, 'up', 'down') AS direction,
    row_number() OVER (PARTITION BY topic, points > 0 ORDER BY abs(points) DESC, word)::INTEGER
        AS rank,
    n,
    points
FROM sums
WHERE points <> 0
QUALIFY rank <= 10
