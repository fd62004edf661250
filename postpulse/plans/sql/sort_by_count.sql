WITH lines AS (
    SELECT unnest(regexp_split_to_array(text || '|||||' || sentiment, '[\r\n]')) AS line
    FROM english_posts SEMI JOIN text_topics USING (text) JOIN text_scores USING (text)
),
line_topics AS (
    SELECT DISTINCT line, topic FROM lines JOIN topic_tags ON contains(lower(line), lower(tag))
),
totals AS (
    SELECT split_part(line, '|||||', 2) || '|' || topic AS key, count(*) AS n
    FROM lines JOIN line_topics USING (line)
    WHERE contains(line, '|||||')
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY n DESC, key) AS rank, key, n FROM totals
