SELECT row_number() OVER (ORDER BY count(*) DESC, term)::INTEGER AS rank, term AS key, count(*) AS n
FROM feed_tokens JOIN watched_hashtags USING (term)
GROUP BY term
