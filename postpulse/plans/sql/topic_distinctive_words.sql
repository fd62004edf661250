WITH text_words AS (
    SELECT DISTINCT text, term AS word FROM text_tokens WHERE regexp_full_match(term, '[a-z]+')
),
overall AS (
    SELECT word, count(*) / (SELECT count(*) FROM english_posts) AS usual_share
    FROM english_posts JOIN text_words USING (text)
    GROUP BY word
),
sizes AS (SELECT topic, count(*) AS size FROM topic_posts GROUP BY topic),
scored AS (
    SELECT topic, word, count(*) AS n, n / size / usual_share AS lift, n * ln(lift) AS score
    FROM topic_posts JOIN text_words USING (text) JOIN overall USING (word) JOIN sizes USING (topic)
    GROUP BY topic, word, size, usual_share
)
SELECT
    topic,
    word,
    row_number() OVER (PARTITION BY topic ORDER BY score DESC, word)::INTEGER AS rank,
    n,
    lift,
    score
FROM scored
WHERE lift > 1
QUALIFY rank <= 20
