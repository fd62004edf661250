WITH used AS (SELECT * FROM distinct_posts JOIN text_scores USING (text) WHERE lang = 'en')
SELECT topic, post.sentiment AS post_sentiment, reply.sentiment AS reply_sentiment, count(*) AS n
FROM used post
JOIN text_topics USING (text)
JOIN used reply ON reply.reply_to = post.post_id AND reply.post_id <> post.post_id
WHERE reply.ts BETWEEN post.ts AND post.ts + INTERVAL 60 MINUTES
GROUP BY ALL
