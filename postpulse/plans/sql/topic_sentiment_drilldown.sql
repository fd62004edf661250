WITH places AS (
    SELECT text, 'tag' AS level, topic, tag FROM text_tag_hits
    UNION SELECT text, 'topic', topic, '*' FROM text_tag_hits
    UNION SELECT text, 'all', '*', '*' FROM text_tag_hits
)
SELECT
    level,
    topic,
    tag,
    count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'neutral') AS neutral,
    count(*) FILTER (sentiment = 'negative') AS negative
FROM english_posts JOIN places USING (text) JOIN text_scores USING (text)
GROUP BY ALL
