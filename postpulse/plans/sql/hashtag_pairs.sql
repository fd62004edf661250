SELECT *, n * (SELECT count(DISTINCT post_id) FROM post_hashtags) / (n_a * n_b) AS lift
FROM hashtag_meetings
WHERE tag_a < tag_b AND n >= 2
