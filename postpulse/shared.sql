-- Definitions that the SQL statements of the reports and jobs share (DuckDB dialect).
WITH watched_hashtags AS (
    SELECT unnest(['#amazon', '#apple', '#facebook', '#google', '#microsoft']) AS term
),
keywords AS (
    SELECT unnest(['anxiety', 'anxious', 'depressed', 'depression', 'lonely', 'stress']) AS term
),
watched AS (SELECT term FROM watched_hashtags UNION ALL SELECT term FROM keywords),

-- Every raw message, with its JSON if it is valid.
messages AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(value) THEN value END AS doc FROM raw_posts
),
feed_posts AS (
    SELECT
        msg_id,
        received_at,
        CASE WHEN json_type(doc, '$.post_id') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.post_id' AS BIGINT) END AS post_id,
        CASE WHEN regexp_full_match(doc ->> '$.ts', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
            THEN try_cast(doc ->> '$.ts' AS TIMESTAMP) END AS ts,
        doc ->> '$.text' AS text,
        CASE WHEN json_type(doc, '$.lang') = 'VARCHAR' THEN doc ->> '$.lang' END AS lang,
        CASE WHEN json_type(doc, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.lon' AS DOUBLE) END AS lon,
        CASE WHEN json_type(doc, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.lat' AS DOUBLE) END AS lat,
        CASE WHEN json_type(doc, '$.user_id') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.user_id' AS BIGINT) END AS user_id,
        CASE WHEN json_type(doc, '$.handle') = 'VARCHAR' THEN doc ->> '$.handle' END AS handle,
        CASE WHEN json_type(doc, '$.reply_to') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.reply_to' AS BIGINT) END AS reply_to
    FROM messages
    WHERE json_type(doc, '$.text') = 'VARCHAR'
),
rejects AS (
    SELECT
        msg_id,
        received_at,
        value,
        CASE
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN json_type(doc, '$.text') IS NULL THEN 'missing_text'
            ELSE 'non_string_text'
        END AS reason
    FROM messages
    WHERE json_type(doc, '$.text') IS DISTINCT FROM 'VARCHAR'
),
english_feed AS (SELECT * FROM feed_posts WHERE lang = 'en'),
english_posts AS (SELECT * FROM posts WHERE lang = 'en'),
distinct_posts AS (SELECT DISTINCT * FROM posts),

-- Facts about each different text, to be joined on the text.
texts AS (
    SELECT text FROM posts WHERE text IS NOT NULL
    UNION SELECT text FROM feed_posts
    UNION SELECT line FROM text_lines
),
text_tokens AS (
    SELECT text, unnest(regexp_split_to_array(lower(text), '[ \r\n]')) AS term FROM texts
),
text_hashtag_uses AS (
    SELECT text, unnest(regexp_extract_all(lower(text), '#[\p{L}\p{N}_]+')) AS hashtag FROM texts
),
text_hashtags AS (SELECT DISTINCT * FROM text_hashtag_uses),
text_tag_hits AS (
    SELECT text, topic, lower(tag) AS tag
    FROM (SELECT text, lower(text) AS lowered FROM texts)
    JOIN topic_tags ON contains(lowered, lower(tag))
),
text_topics AS (SELECT DISTINCT text, topic FROM text_tag_hits),
text_cleaned AS (
    SELECT
        text,
        regexp_replace(
            text, '@[A-Za-z0-9]+|[^0-9A-Za-z \t][\p{L}\p{N}_]+://[^\t-\r\x{85}\p{Z}]+', ' ', 'g'
        ) AS cleaned
    FROM texts
),
text_word_points AS (
    SELECT text, word, if(previous IN ('not', 'no', 'never'), -score, 2 * score) AS points
    FROM (
        SELECT text, unnest(words) AS word, unnest([''] || words) AS previous
        FROM (
            SELECT text, regexp_extract_all(lower(cleaned), '[a-z'']+') AS words FROM text_cleaned
        )
    )
    JOIN lexicon USING (word)
),
text_scores AS (
    SELECT
        text,
        count(points)::INTEGER AS hits,
        coalesce(sum(points) / (2000 * count(points)), 0) AS polarity,
        CASE
            WHEN sum(points) > 0 THEN 'positive'
            WHEN sum(points) < 0 THEN 'negative'
            ELSE 'neutral'
        END AS sentiment
    FROM texts LEFT JOIN text_word_points USING (text)
    GROUP BY text
),

-- One row per English post and topic, per token, and per labelled line and topic.
topic_posts AS (SELECT * FROM english_posts JOIN text_topics USING (text)),
scored_topic_posts AS (SELECT * FROM topic_posts JOIN text_scores USING (text)),
post_tokens AS (SELECT * FROM english_posts JOIN text_tokens USING (text)),
feed_tokens AS (SELECT * FROM english_feed JOIN text_tokens USING (text)),
line_tokens AS (SELECT * FROM text_lines JOIN text_tokens ON line = text),
labelled_totals AS (
    SELECT split_part(line, '|||||', 2) || '|' || topic AS key, count(DISTINCT line_id) AS n
    FROM labelled_lines JOIN topic_tags ON contains(lower(line), lower(tag))
    WHERE contains(line, '|||||')
    GROUP BY ALL
),

-- The hashtags of each different post, and the posts that every two hashtags share.
post_hashtags AS (SELECT post_id, hashtag FROM distinct_posts JOIN text_hashtags USING (text)),
hashtag_totals AS (SELECT hashtag, count(*) AS n FROM post_hashtags GROUP BY ALL),
hashtag_meetings AS (
    SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS n, of_a.n AS n_a, of_b.n AS n_b
    FROM post_hashtags a
    JOIN post_hashtags b ON a.post_id = b.post_id AND a.hashtag <> b.hashtag
    JOIN hashtag_totals of_a ON of_a.hashtag = a.hashtag
    JOIN hashtag_totals of_b ON of_b.hashtag = b.hashtag
    GROUP BY ALL
)
