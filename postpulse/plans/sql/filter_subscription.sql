SELECT post_id, text
FROM english_posts
WHERE contains(text, '#') OR (lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50)
