SELECT post_id, hits, polarity, sentiment FROM posts LEFT JOIN text_scores USING (text)
