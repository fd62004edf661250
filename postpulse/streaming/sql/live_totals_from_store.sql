WITH latest AS (
    SELECT post_id, text, lang FROM feed_posts
    WHERE post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC, msg_id DESC) = 1
),
deleted AS (
    SELECT try_cast(doc ->> '$.delete.post_id' AS BIGINT) AS post_id FROM messages
    WHERE json_type(doc, '$.delete.post_id') LIKE '%BIGINT'
),
stored AS (SELECT post_id, text, lang FROM distinct_posts),
merged AS (SELECT * FROM latest UNION ALL SELECT * FROM stored ANTI JOIN latest USING (post_id)),
versions AS (
    SELECT *, true AS at_start FROM stored
    UNION ALL SELECT *, false FROM merged ANTI JOIN deleted USING (post_id)
),
uses AS (SELECT term, at_start FROM versions JOIN text_tokens USING (text) WHERE lang = 'en')
SELECT term AS key, count(*) FILTER (at_start) AS start_n, count(*) FILTER (NOT at_start) AS n
FROM watched LEFT JOIN uses USING (term)
GROUP BY term
