SELECT post_id, cleaned AS clean_text FROM posts LEFT JOIN text_cleaned USING (text)
