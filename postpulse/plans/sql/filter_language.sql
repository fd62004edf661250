SELECT post_id, lang FROM english_posts
