SELECT
    row_number() OVER (ORDER BY count(*) DESC, term)::INTEGER AS rank,
    term || ': ' || count(*) AS line
FROM post_tokens JOIN keywords USING (term)
GROUP BY term
