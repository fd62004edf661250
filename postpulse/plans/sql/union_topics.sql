SELECT post_id, topic FROM posts JOIN text_topics USING (text)
