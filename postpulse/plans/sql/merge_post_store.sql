WITH latest AS (
    SELECT post_id, text, lang, 'feed' AS origin
    FROM feed_posts
    WHERE post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC, msg_id DESC) = 1
),
merged AS (
    SELECT * FROM latest
    UNION ALL
    SELECT post_id, text, lang, 'store' FROM distinct_posts ANTI JOIN latest USING (post_id)
),
deleted AS (
    SELECT try_cast(doc ->> '$.delete.post_id' AS BIGINT) AS post_id
    FROM messages
    WHERE json_type(doc, '$.delete.post_id') LIKE '%BIGINT'
)
SELECT * FROM merged ANTI JOIN deleted USING (post_id)
