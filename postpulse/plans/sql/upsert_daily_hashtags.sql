SELECT ts::DATE AS day, hashtag, count(*) AS n, max(received_at) AS last_received
FROM feed_posts JOIN text_hashtag_uses USING (text)
WHERE ts IS NOT NULL
GROUP BY ALL
