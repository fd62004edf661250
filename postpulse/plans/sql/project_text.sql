SELECT text FROM feed_posts
