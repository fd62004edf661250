WITH totals AS (
    SELECT hashtag, count(*) AS total
    FROM english_posts JOIN text_hashtags USING (text)
    GROUP BY hashtag
),
candidates AS (SELECT * FROM totals ANTI JOIN topic_tags ON contains(hashtag, lower(tag)))
SELECT topic, hashtag, count(*) AS n, total, n / total AS share
FROM topic_posts JOIN text_hashtags USING (text) JOIN candidates USING (hashtag)
GROUP BY topic, hashtag, total
HAVING n >= 3 AND share > 0.5
