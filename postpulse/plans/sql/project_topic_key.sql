SELECT post_id, sentiment || '|' || topic AS key FROM scored_topic_posts
