SELECT post_id, lon, lat FROM posts WHERE lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50
