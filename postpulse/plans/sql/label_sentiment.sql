SELECT post_id, sentiment FROM posts LEFT JOIN text_scores USING (text)
