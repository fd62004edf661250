SELECT * FROM feed_posts
