WITH listed AS (SELECT DISTINCT topic, lower(tag) AS tag FROM topic_tags),
look_alikes AS (
    SELECT topic, hashtag
    FROM (SELECT DISTINCT hashtag FROM text_hashtags) JOIN listed ON contains(hashtag, tag)
    GROUP BY ALL
    HAVING NOT bool_or(hashtag = tag)
),
exact AS (
    SELECT DISTINCT text, topic, true AS has_tag FROM text_hashtags JOIN listed ON hashtag = tag
)
SELECT topic, hashtag, count(*) AS n, count(*) FILTER (has_tag IS NULL) AS n_only
FROM english_posts
JOIN text_hashtags USING (text)
JOIN look_alikes USING (hashtag)
LEFT JOIN exact USING (text, topic)
GROUP BY ALL
