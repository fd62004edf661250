SELECT
    row_number() OVER (ORDER BY count(*) DESC, term)::INTEGER AS rank,
    term || ': ' || count(*) AS line
FROM line_tokens JOIN watched_hashtags USING (term)
GROUP BY term
