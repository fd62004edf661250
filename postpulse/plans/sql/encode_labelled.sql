SELECT post_id, text || '|||||' || sentiment AS line FROM posts LEFT JOIN text_scores USING (text)
