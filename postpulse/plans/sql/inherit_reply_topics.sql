WITH RECURSIVE tagged AS MATERIALIZED (
    SELECT post_id AS source_id, topic FROM distinct_posts JOIN text_topics USING (text)
),
untagged AS MATERIALIZED (
    SELECT post_id, reply_to FROM distinct_posts ANTI JOIN tagged ON post_id = source_id
),
heirs AS (
    SELECT DISTINCT source_id, source_id AS post_id, 0 AS steps FROM tagged
    UNION ALL
    SELECT source_id, untagged.post_id, steps + 1
    FROM heirs JOIN untagged ON untagged.reply_to = heirs.post_id
)
SELECT post_id, topic, source_id, steps FROM heirs JOIN tagged USING (source_id) WHERE steps > 0
